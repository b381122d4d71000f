"""Rule tables of the expense domain, stated once, in precedence order.

These values define results, so they are kept exactly as the product specifies
them. Operators accept replacements where the caller may vary a rule.
"""

from __future__ import annotations

# The eight standard categories.
CATEGORIES = ["Food", "Travel", "Entertainment", "Shopping", "Healthcare", "Bills", "Education", "Other"]

# Label synonyms for canonicalising free-text categories; the first contained synonym wins.
CATEGORY_SYNONYMS = [
    ("Food", ["food & dining", "food & drink", "restaurants", "groceries", "dining"]),
    ("Travel", ["transportation", "gas & fuel", "public transportation", "taxi", "flight"]),
    ("Entertainment", ["entertainment & recreation", "movies", "music", "games"]),
    ("Shopping", ["shopping & retail", "clothing", "electronics", "online shopping"]),
    ("Healthcare", ["medical", "health", "doctor", "pharmacy"]),
    ("Bills", ["utilities", "phone", "internet", "electricity"]),
    ("Education", ["learning", "books", "course", "training"]),
]

# Description keywords for the rule-based categoriser; the first category with a contained keyword wins.
CATEGORY_KEYWORDS = [
    ("Food", ["food", "restaurant", "meal", "lunch", "dinner", "breakfast", "cafe", "pizza", "burger",
              "grocery", "supermarket", "mcdonalds", "kfc", "starbucks", "dominos"]),
    ("Travel", ["uber", "taxi", "bus", "train", "flight", "petrol", "fuel", "parking", "toll", "ola",
                "metro", "auto"]),
    ("Entertainment", ["movie", "cinema", "netflix", "game", "concert", "show", "spotify", "amazon prime",
                       "youtube"]),
    ("Shopping", ["amazon", "flipkart", "clothes", "shirt", "shoes", "electronics", "mobile", "laptop",
                  "shopping"]),
    ("Healthcare", ["doctor", "hospital", "medicine", "pharmacy", "medical", "health", "clinic", "dentist"]),
    ("Bills", ["electricity", "water", "gas", "internet", "phone", "broadband", "utility", "bill"]),
    ("Education", ["course", "book", "education", "school", "university", "training", "learning"]),
]
KEYWORD_CONFIDENCE = 0.6
KEYWORD_FALLBACK_CONFIDENCE = 0.3

# Normal amount range per category (inclusive bounds) for the rule-based anomaly check.
NORMAL_RANGES = {
    "Food": (20.0, 1500.0),
    "Travel": (10.0, 2000.0),
    "Entertainment": (50.0, 3000.0),
    "Shopping": (100.0, 5000.0),
    "Healthcare": (50.0, 15000.0),
    "Bills": (200.0, 6000.0),
    "Education": (500.0, 25000.0),
}
# Amount-only rule: outside [10, 10000] is unusual.
GENERAL_LOW, GENERAL_HIGH = 10.0, 10000.0

# Share-of-spend limits in percent, and the limit of any category not listed.
SHARE_LIMITS = {"Bills": 40.0, "Food": 25.0, "Shopping": 15.0, "Healthcare": 20.0, "Travel": 10.0,
                "Entertainment": 10.0, "Other": 10.0, "Rent": 30.0, "Transport": 15.0, "Snacks": 5.0,
                "Utilities": 15.0}
DEFAULT_SHARE_LIMIT = 20.0

# Budget template for users without spending history: category, share, priority.
ALLOCATION_TEMPLATE = [
    ("Food", 0.30, "high"),
    ("Bills", 0.25, "high"),
    ("Travel", 0.15, "medium"),
    ("Shopping", 0.12, "medium"),
    ("Entertainment", 0.08, "medium"),
    ("Healthcare", 0.06, "high"),
    ("Education", 0.04, "medium"),
]

ESSENTIAL = ["Food", "Healthcare", "Bills", "Education"]
DISCRETIONARY = ["Travel", "Entertainment", "Shopping"]

# Category codes of the anomaly model (alphabetical; unknown categories share code 0).
CATEGORY_CODES = {"Bills": 0, "Education": 1, "Entertainment": 2, "Food": 3, "Healthcare": 4,
                  "Shopping": 5, "Travel": 6}

# Header aliases of uploaded files, by standard column name.
HEADER_ALIASES = [
    ("date", ["transaction_date", "expense_date", "dt"]),
    ("amount", ["expense", "cost", "price", "value", "spend"]),
    ("description", ["desc", "details", "item", "expense_desc", "transaction_desc"]),
    ("category", ["cat", "type", "expense_type", "class"]),
]
REQUIRED_COLUMNS = ["date", "amount", "description"]

# Tokens that mean "no value" in uploaded files.
NULL_TOKENS = ["", "NA", "N/A", "null", "None", "nan"]

# Accepted date formats of uploaded files, tried in order: (Spark pattern, whole-value shape).
DATE_FORMATS = [
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
    ("yyyy-MM-dd'T'HH:mm:ss", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
    ("dd-MM-yyyy", r"^\d{2}-\d{2}-\d{4}$"),
    ("MM/dd/yyyy", r"^\d{2}/\d{2}/\d{4}$"),
    ("dd/MM/yyyy", r"^\d{2}/\d{2}/\d{4}$"),
    ("yyyy/MM/dd", r"^\d{4}/\d{2}/\d{2}$"),
]

# Brand spellings made uniform in descriptions: (case-insensitive whole-word pattern, replacement), in order.
BRAND_REWRITES = [
    ("mcdonalds?(?:'s)?", "McDonald's"),
    ("uber", "Uber"),
    ("amazon", "Amazon"),
    ("netflix", "Netflix"),
    ("starbucks?", "Starbucks"),
    ("google", "Google"),
    ("apple", "Apple"),
    ("microsoft", "Microsoft"),
]
UNKNOWN_DESCRIPTION = "Unknown Expense"

# Alert thresholds in force unless a caller passes others.
BUDGET_WARNING = 0.7
BUDGET_CRITICAL = 0.9
ANOMALY_THRESHOLD = 0.6
CATEGORY_THRESHOLD = 0.8
