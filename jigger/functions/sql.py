"""SQL text for the same cleaning rules, used by the DuckDB reference queries
that the tests compare the Spark jobs against."""

from __future__ import annotations

from jigger.functions.text import WHITESPACE

# The strip characters as a SQL string expression.
WS_SQL = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def strip_sql(expr: str) -> str:
    return f"trim({expr}, {WS_SQL})"


def title_sql(expr: str) -> str:
    runs = r"'[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'"
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, {runs}), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


def glass_sql(expr: str) -> str:
    s = strip_sql(expr)
    return f"(CASE WHEN {s} <> '' THEN {title_sql(s)} END)"


def fold_sql(expr: str) -> str:
    return f"lower({strip_sql(expr)})"


def position_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


def overflow_sql(expr: str) -> str:
    return (f"coalesce(regexp_full_match({expr}, '[0-9]+') AND TRY_CAST({expr} AS INTEGER) IS NULL, false)")


# Both feeds in the conformed line shape.
LINES_SQL = f"""
SELECT 'the_cocktail_db' AS source, drink AS name, category, glass, ingredient_order,
       CAST(ingredient_order AS VARCHAR) AS raw_position, false AS position_overflow, ingredient, measure
FROM the_cocktail_db
UNION ALL
SELECT 'boston_cocktails' AS source, name, category, CAST(NULL AS VARCHAR) AS glass,
       {position_sql('ingredient_number')} AS ingredient_order, ingredient_number AS raw_position,
       {overflow_sql('ingredient_number')} AS position_overflow, ingredient, measure
FROM boston_cocktails
"""

VALID_LINES_SQL = f"""
SELECT *, {strip_sql('ingredient')} AS ingredient_key FROM ({LINES_SQL})
WHERE ingredient IS NOT NULL AND {strip_sql('ingredient')} <> ''
"""

HEADERS_SQL = f"""
SELECT source, name, max(category) AS category, max(glass) AS raw_glass, {glass_sql('max(glass)')} AS glass
FROM ({LINES_SQL}) GROUP BY source, name
"""
