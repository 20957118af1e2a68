"""Table schemas, keys and rules of the recipe catalog and its staging feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE_COCKTAIL_DB = "the_cocktail_db"
SOURCE_BOSTON = "boston_cocktails"
SOURCES = (SOURCE_COCKTAIL_DB, SOURCE_BOSTON)

DECIMAL = T.DecimalType(38, 18)

COCKTAIL_DB_SCHEMA = T.StructType([
    T.StructField("drink", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("glass", T.StringType()),
    T.StructField("iba", T.StringType()),
    T.StructField("ingredient_order", T.IntegerType()),
    T.StructField("ingredient", T.StringType()),
    T.StructField("measure", T.StringType()),
])

# The columns that only tell when a line arrived; used by incremental and streaming loads.
COCKTAIL_DB_ARRIVAL_SCHEMA = T.StructType(COCKTAIL_DB_SCHEMA.fields + [
    T.StructField("loaded_at", T.TimestampType()),
])

BOSTON_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("ingredient_number", T.StringType()),
    T.StructField("ingredient", T.StringType()),
    T.StructField("measure", T.StringType()),
])

RECIPE_DELIVERIES_SCHEMA = T.StructType([
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("glass", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("instructions", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("ingredient", T.StringType()),
    T.StructField("measure", T.StringType()),
])

GLASS_TYPE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

INGREDIENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("alcohol_content", DECIMAL),
    T.StructField("description", T.StringType()),
])

COCKTAIL_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("instructions", T.StringType()),
    T.StructField("glass_type_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("timing", T.StringType()),
    T.StructField("taste_profile", T.StringType()),
    T.StructField("iba_classification", T.StringType()),
    T.StructField("aliases", T.ArrayType(T.StringType())),
    T.StructField("source", T.StringType()),
])

COCKTAIL_INGREDIENT_SCHEMA = T.StructType([
    T.StructField("cocktail_id", T.LongType()),
    T.StructField("ingredient_id", T.LongType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("ingredient_order", T.IntegerType()),
    T.StructField("optional", T.BooleanType()),
    T.StructField("notes", T.StringType()),
    T.StructField("source_dataset", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

MEASUREMENTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cocktail_id", T.LongType()),
    T.StructField("ingredient_id", T.LongType()),
    T.StructField("quantity", DECIMAL),
    T.StructField("unit", T.StringType()),
    T.StructField("optional", T.BooleanType()),
])

USERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("password_hash", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("cocktail_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("notes", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("private", T.BooleanType()),
])

COCKTAIL_IMAGES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cocktail_id", T.LongType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("alt_text", T.StringType()),
])

PANTRY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ingredient", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "the_cocktail_db": COCKTAIL_DB_SCHEMA,
    "boston_cocktails": BOSTON_SCHEMA,
    "recipe_deliveries": RECIPE_DELIVERIES_SCHEMA,
    "glass_type": GLASS_TYPE_SCHEMA,
    "ingredient": INGREDIENT_SCHEMA,
    "cocktail": COCKTAIL_SCHEMA,
    "cocktail_ingredient": COCKTAIL_INGREDIENT_SCHEMA,
    "measurements": MEASUREMENTS_SCHEMA,
    "users": USERS_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "cocktail_images": COCKTAIL_IMAGES_SCHEMA,
    "pantry": PANTRY_SCHEMA,
}

# The four tables an import writes, in dependency order.
IMPORT_TABLES = ("glass_type", "ingredient", "cocktail", "cocktail_ingredient")
# Every catalog and people table the rules cover.
RULE_TABLES = ("glass_type", "ingredient", "cocktail", "cocktail_ingredient",
               "measurements", "users", "ratings", "cocktail_images")

# Columns that must hold a value.
NOT_NULL = (
    ("glass_type", "id"), ("glass_type", "name"),
    ("ingredient", "id"), ("ingredient", "name"),
    ("cocktail", "id"), ("cocktail", "name"),
    ("cocktail_ingredient", "cocktail_id"), ("cocktail_ingredient", "ingredient_id"),
    ("measurements", "id"),
    ("users", "id"), ("users", "username"), ("users", "password_hash"),
    ("ratings", "id"),
    ("cocktail_images", "id"),
)

# Primary keys, then unique keys.
UNIQUE_KEYS = (
    ("glass_type", ("id",)),
    ("ingredient", ("id",)),
    ("cocktail", ("id",)),
    ("cocktail_ingredient", ("cocktail_id", "ingredient_id")),
    ("measurements", ("id",)),
    ("users", ("id",)),
    ("ratings", ("id",)),
    ("cocktail_images", ("id",)),
    ("glass_type", ("name",)),
    ("ingredient", ("name",)),
    ("cocktail", ("name",)),
    ("users", ("username",)),
)

# Inclusive value ranges; NULL passes.
RANGES = (
    ("ingredient", "alcohol_content", 0, 100),
    ("ratings", "rating", 1, 5),
)

# Declared string lengths, counted after dropping trailing spaces.
MAX_LENGTHS = (
    ("measurements", "unit", 50),
    ("users", "username", 50),
    ("users", "email", 100),
    ("cocktail_images", "alt_text", 255),
)

# (child table, column, parent table); every key references the parent's id.
FOREIGN_KEYS = (
    ("cocktail", "glass_type_id", "glass_type"),
    ("cocktail_ingredient", "cocktail_id", "cocktail"),
    ("cocktail_ingredient", "ingredient_id", "ingredient"),
    ("measurements", "cocktail_id", "cocktail"),
    ("measurements", "ingredient_id", "ingredient"),
    ("ratings", "user_id", "users"),
    ("ratings", "cocktail_id", "cocktail"),
    ("cocktail_images", "cocktail_id", "cocktail"),
)


def row_rules(table: str) -> list[tuple[str, str, Column]]:
    """(rule, column, condition of a violation) for the rules that a single row can break."""
    return ([("not_null", c, F.col(c).isNull()) for t, c in NOT_NULL if t == table]
            + [("range", c, ~F.col(c).between(low, high)) for t, c, low, high in RANGES if t == table]
            + [("length", c, F.length(F.rtrim(F.col(c), F.lit(" "))) > n) for t, c, n in MAX_LENGTHS if t == table])
