"""DataFrame -> DataFrame operators of the expense domain, keyed by ``user_id``."""
