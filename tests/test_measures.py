"""Quantities as numbers, and recipe strength, on rows made up for the test."""

from decimal import Decimal

from jigger import schemas
from jigger.functions.quantity import split_quantity
from jigger.plans import measures

KNOWN = {
    "50ml": (50.0, "ml"), "1½ oz": (1.5, "oz"), "1 1/2 oz": (1.5, "oz"), "¾oz": (0.75, "oz"), "juice of 1/2": (0.5, None),
    "one large sprig": (1.0, "sprig"), "2-3 dashes": (2.5, "dash"), "2–3 dashes": (2.5, "dash"), "a pinch": (1.0, "pinch"),
    "about 2 fl oz": (2.0, "oz"), "2 oz (about 60 ml)": (2.0, "oz"), "1/0 oz": (None, "oz"), "another": (None, None),
    "1/2/3 oz": (None, None), "": (None, None), None: (None, None), " 10 cl\n": (10.0, "cl"), "to taste": (None, None),
}


def test_quantities_are_split_into_amount_and_unit(spark):
    got = split_quantity(spark.createDataFrame([(k,) for k in KNOWN], "raw string"), "raw").collect()
    assert {r.raw: (r.amount, r.unit) for r in got} == KNOWN


def test_strength_leaves_unknown_contents_out(spark, tmp_path):
    def store(name, rows):
        schema = schemas.TABLE_SCHEMAS[name]
        spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema).write.parquet(
            f"{tmp_path}/{name}.parquet")

    store("ingredient", [{"id": i, "name": str(i), "alcohol_content": c and Decimal(c)}
                         for i, c in enumerate(("40", "0", None, "400"))])
    store("cocktail", [{"id": i, "name": str(i)} for i in (1, 2, 3)])
    store("cocktail_ingredient", [{"cocktail_id": c, "ingredient_id": i, "quantity": "10 ml"}
                                  for c, i in ((1, 0), (1, 1), (1, 2), (1, 3), (2, 2))])
    got = {r.cocktail_id: (r.total_ml, r.known_ml, r.alcohol_ml, r.abv)
           for r in measures.estimate_recipe_strength(spark, str(tmp_path)).collect()}
    assert got == {1: (40.0, 20.0, 4.0, 20.0), 2: (10.0, None, None, None), 3: (None, None, None, None)}
