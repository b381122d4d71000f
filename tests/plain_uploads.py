"""A plain-Python reading of the upload rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import numpy as np
import pyarrow.parquet as pq

ALIASES = [("date", ["transaction_date", "expense_date", "dt"]),
           ("amount", ["expense", "cost", "price", "value", "spend"]),
           ("description", ["desc", "details", "item", "expense_desc", "transaction_desc"]),
           ("category", ["cat", "type", "expense_type", "class"])]
NULLS = {"", "NA", "N/A", "null", "None", "nan"}
FORMATS = [("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
           ("%Y-%m-%dT%H:%M:%S", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"),
           ("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%d-%m-%Y", r"\d{2}-\d{2}-\d{4}"),
           ("%m/%d/%Y", r"\d{2}/\d{2}/\d{4}"), ("%d/%m/%Y", r"\d{2}/\d{2}/\d{4}"), ("%Y/%m/%d", r"\d{4}/\d{2}/\d{2}")]
PLAIN = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
BRANDS = [(r"mcdonalds?(?:'s)?", "McDonald's"), ("uber", "Uber"), ("amazon", "Amazon"), ("netflix", "Netflix"),
          ("starbucks?", "Starbucks"), ("google", "Google"), ("apple", "Apple"), ("microsoft", "Microsoft")]
SYNONYMS = [("Food", ["food & dining", "food & drink", "restaurants", "groceries", "dining"]),
            ("Travel", ["transportation", "gas & fuel", "public transportation", "taxi", "flight"]),
            ("Entertainment", ["entertainment & recreation", "movies", "music", "games"]),
            ("Shopping", ["shopping & retail", "clothing", "electronics", "online shopping"]),
            ("Healthcare", ["medical", "health", "doctor", "pharmacy"]),
            ("Bills", ["utilities", "phone", "internet", "electricity"]),
            ("Education", ["learning", "books", "course", "training"])]
STANDARD = ["Food", "Travel", "Entertainment", "Shopping", "Healthcare", "Bills", "Education", "Other"]


def read_lines(folder):
    rows = pq.read_table(f"{folder}/upload_lines.parquet").to_pylist()
    files = pq.read_table(f"{folder}/upload_files.parquet").to_pylist()
    by_file = {f["upload_id"]: [] for f in files}
    for r in rows:
        by_file.setdefault(r["upload_id"], []).append((r["line_no"], r["raw"]))
    return files, by_file


def encoding(lines):
    try:
        for _, raw in lines:
            raw.decode("utf-8")
        return "utf-8"
    except UnicodeDecodeError:
        return "latin-1"


def split(line):
    return next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True))


def decode(raw, enc):
    text = raw.decode(enc)
    return text[:-2] if text.endswith("\r\n") else text[:-1] if text.endswith("\n") else text


def mapping(header_fields):
    cleaned = [h.strip().lower() for h in header_fields]
    chosen = {}
    for name, aliases in ALIASES:
        exact = [i for i, h in enumerate(cleaned) if h == name]
        alias = [i for i, h in enumerate(cleaned) if h in aliases]
        if exact:
            chosen[name] = exact[0]
        elif alias:
            chosen[name] = alias[0]
    missing = ",".join(n for n in ("date", "amount", "description") if n not in chosen)
    return cleaned, chosen, missing


def field(fields, pos):
    if pos is None or pos >= len(fields):
        return None
    v = fields[pos].strip()
    return None if v in NULLS else v


def parse_date(v):
    if v is None:
        return None
    for fmt, shape in FORMATS:
        if re.fullmatch(shape, v):
            try:
                return dt.datetime.strptime(v, fmt)
            except ValueError:
                continue
    return None


def parse_amount(v):
    if v is None:
        return None
    if PLAIN.fullmatch(v):
        return float(v)
    s = re.sub(r"[^0-9.\-]", "", v)
    return float(s) if PLAIN.fullmatch(s) else None


def clean_description(v):
    s = (v or "").strip()
    if v is None or s in ("", "nan"):
        return "Unknown Expense"
    for pat, rep in BRANDS:
        s = re.sub(rf"(?i)(?<![^\W])(?:{pat})(?![^\W])", rep, s)
    return s


def category(v):
    if v is None:
        return "Other"
    c = v.strip().lower()
    for name, words in SYNONYMS:
        if any(w in c for w in words):
            return name
    for name in STANDARD:
        if c == name.lower():
            return name
    return "Other"


def cleaned(folder, as_of):
    files, by_file = read_lines(folder)
    out = []
    for f in files:
        lines = sorted(by_file.get(f["upload_id"], []))
        if not lines or lines[0][0] != 0:
            continue
        enc = encoding(lines)
        _, chosen, missing = mapping(split(decode(lines[0][1], enc)))
        if missing:
            continue
        rows = []
        for line_no, raw in lines[1:]:
            fields = split(decode(raw, enc))
            d = parse_date(field(fields, chosen["date"]))
            if d is None or d > as_of:
                continue
            a = parse_amount(field(fields, chosen["amount"]))
            if a is None or not math.isfinite(a) or a <= 0:
                continue
            rows.append([line_no, d, a, field(fields, chosen["description"]),
                         field(fields, chosen["category"]) if "category" in chosen else None])
        if not rows:
            continue
        q1, q3 = np.percentile([r[2] for r in rows], [25, 75])
        seen = {}
        for line_no, d, a, desc, cat in rows:
            key = (d, a, clean_description(desc))
            if key in seen:
                continue
            seen[key] = True
            out.append({"upload_id": f["upload_id"], "line_no": line_no, "user_id": f["user_id"], "date": d,
                        "amount": a, "description": key[2], "category": category(cat),
                        "is_outlier": bool(a < q1 - 3 * (q3 - q1) or a > q3 + 3 * (q3 - q1))})
    return out
