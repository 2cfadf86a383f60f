"""Rule data: keyword lists that decide roles, domains and synonyms.

Keywords match as case-insensitive substrings unless a rule says otherwise.
Substring matching is deliberate and has visible effects: ``l_discount``
contains "count", so it is a summed metric.
"""

from __future__ import annotations

# Builder rules: a numeric column whose lower-cased name contains one of these is a METRIC.
METRIC_KEYWORDS = (
    "price", "amt", "amount", "cost", "revenue", "rev", "sales", "balance", "value",
    "total", "qty", "quantity", "cnt", "count", "volume",
)

# Standalone rules: a metric whose lower-cased column name contains one of these is summed, any other is averaged.
ADDITIVE_KEYWORDS = (
    "price", "amt", "amount", "cost", "revenue", "sales", "quantity", "qty", "cnt", "count", "volume", "total", "balance",
)

# Builder rules: type-name fragments (upper case) of each type family.
TIME_TYPE_WORDS = ("DATE", "TIMESTAMP", "TIME")
STRING_TYPE_WORDS = ("VARCHAR", "CHAR", "TEXT", "STRING")
NUMBER_TYPE_WORDS = ("NUMBER", "DECIMAL", "NUMERIC", "INT", "FLOAT", "DOUBLE", "REAL")

# Name-based rules: name fragments (upper case) marking time and key columns,
# and the numeric type-name fragments that make a column a METRIC.
NAME_TIME_WORDS = ("DATE", "TIME", "TIMESTAMP", "YEAR", "MONTH", "DAY", "WEEK", "QUARTER", "PERIOD")
NAME_TIME_TYPE_WORDS = ("DATE", "TIMESTAMP")
NAME_KEY_WORDS = ("KEY", "_ID", "_SK", "_PK", "_FK")
NAME_NUMBER_TYPE_WORDS = ("NUMBER", "FLOAT", "DECIMAL", "NUMERIC", "INT", "INTEGER", "BIGINT", "DOUBLE", "REAL")

# Eight business domains in rank order (lower rank wins ties), each with the
# keywords counted once when present in the view, table and column names.
DOMAIN_KEYWORDS = (
    ("Finance", ("revenue", "price", "cost", "tax", "discount", "balance", "profit", "expense", "invoice",
                 "payment")),
    ("Sales", ("order", "sales", "customer", "quote", "opportunity", "deal", "pipeline", "lead")),
    ("Customer", ("customer", "account", "contact", "segment", "address", "phone", "market")),
    ("Supply Chain", ("supplier", "part", "lineitem", "line_item", "ship", "receipt", "warehouse", "inventory",
                      "stock", "order")),
    ("Operations", ("status", "priority", "ship", "clerk", "process", "operation")),
    ("Marketing", ("campaign", "promo", "mktsegment", "segment", "channel", "impression", "click")),
    ("HR", ("employee", "hire", "salary", "department", "manager", "position")),
    ("Product", ("product", "sku", "brand", "category", "part")),
)

# Ten domains in rank order for the frequency rule, which counts every
# (column, keyword) hit on the latest version's column names.
FREQUENCY_DOMAIN_KEYWORDS = (
    ("Finance", ("price", "amount", "cost", "revenue", "balance", "total", "tax", "discount", "payment",
                 "invoice")),
    ("Sales", ("order", "customer", "segment", "sales", "quote", "deal", "opportunity")),
    ("Marketing", ("campaign", "lead", "channel", "engagement", "impression", "click")),
    ("Supply Chain", ("lineitem", "ship", "receipt", "quantity", "supplier", "part", "warehouse", "shipdate",
                      "shipmode")),
    ("Operations", ("priority", "status", "clerk", "process", "queue")),
    ("HR", ("employee", "hire", "salary", "department", "manager", "headcount")),
    ("Customer", ("custkey", "phone", "address", "nation", "contact", "mktsegment")),
    ("Product", ("part", "sku", "catalog", "brand")),
    ("Risk", ("risk", "fraud", "compliance", "audit")),
    ("IT", ("log", "event", "session", "error")),
)

# Business phrases declared for the sample model's members (whole-phrase match).
SYNONYMS = (
    ("o_totalprice_sum", ("revenue", "sales", "income", "order value", "total order value")),
    ("l_quantity_sum", ("quantity", "units", "qty", "volume")),
    ("l_extendedprice_sum", ("line revenue", "line item revenue", "gross revenue")),
    ("l_discount_sum", ("discount", "total discount")),
    ("c_name", ("customer", "client", "account name")),
    ("c_mktsegment", ("segment", "market", "customer segment", "industry")),
    ("o_orderpriority", ("priority", "order priority")),
    ("l_shipmode", ("ship mode", "shipping mode", "transport")),
)

# Privileges on a view that entitle a role to query it.
ENTITLING_PRIVILEGES = ("SELECT", "OWNERSHIP", "REFERENCES", "USAGE")
