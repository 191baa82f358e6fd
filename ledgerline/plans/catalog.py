"""Stock item catalogue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import contains_ci, starts_with_ci
from ledgerline.operators.positions import global_position, neighbours, tile
from ledgerline.operators.reshape import unpivot_non_null
from ledgerline.sources import Tables


def items_by_name(t: Tables, contains: str = "urgent", prefix: str = "Animal") -> DataFrame:
    """Stock items whose name contains ``contains`` or begins with ``prefix``.

    Case is ignored on both sides; spaces are not trimmed.  Columns:
    stock_item_id, stock_item_name.
    """
    name = F.col("stock_item_name")
    return (t.stock_items
              .where(contains_ci(name, contains) | starts_with_ci(name, prefix))
              .select("stock_item_id", "stock_item_name"))


def cheapest_items(t: Tables) -> DataFrame:
    """Every stock item at the lowest non-null unit price (all ties).

    The minimum is a scalar subquery evaluated once.
    Columns: stock_item_id, stock_item_name, unit_price.
    """
    items = t.stock_items.select("stock_item_id", "stock_item_name", "unit_price")
    lowest = items.agg(F.min("unit_price")).scalar()
    return items.where(F.col("unit_price") == lowest)


def item_window_profile(t: Tables, tiles: int = 30) -> DataFrame:
    """Each stock item's position and neighbours by name, letter counts and weight tile.

    Name order is the lower-cased name, then the item id.  The letter is the
    first character of the lower-cased name.  Positions are computed per
    letter and offset by the sizes of earlier letters, so no window spans
    the whole catalogue; neighbours are joins on position.

    Columns: stock_item_id, stock_item_name, brand, unit_price,
    letter_row_number (int), total_count, letter_count, next_item_id,
    prev_item_id, prev2_item_name ('No items' when fewer than two items
    precede), weight_group (1..tiles, by typical weight with nulls first,
    then item id).
    """
    items = t.stock_items.select("stock_item_id", "stock_item_name", "brand", "unit_price",
                                 "typical_weight_per_unit")
    items = (items.withColumn("_lname", F.lower("stock_item_name"))
                  .withColumn("letter", F.substring("_lname", 1, 1)))
    by_name = global_position(items, ["letter"], [F.col("_lname"), F.col("stock_item_id")],
                              out_col="name_pos", bucket_rank_col="letter_row_number",
                              bucket_size_col="letter_count", total_col="total_count")
    by_name = neighbours(by_name, "name_pos", {
        "next_item_id": (1, "stock_item_id"),
        "prev_item_id": (-1, "stock_item_id"),
        "_prev2_name": (-2, "stock_item_name"),
    })
    by_weight = global_position(items.select("stock_item_id", "typical_weight_per_unit"),
                                ["typical_weight_per_unit"], [F.col("stock_item_id")], out_col="weight_pos")
    out = by_name.join(by_weight.select("stock_item_id", "weight_pos"), "stock_item_id", "inner")
    return out.select(
        "stock_item_id", "stock_item_name", "brand", "unit_price",
        F.col("letter_row_number").cast("int").alias("letter_row_number"),
        F.col("total_count").cast("bigint").alias("total_count"),
        F.col("letter_count").cast("bigint").alias("letter_count"),
        "next_item_id", "prev_item_id",
        F.when(F.col("_prev2_name_found"), F.col("_prev2_name")).otherwise(F.lit("No items")).alias("prev2_item_name"),
        tile(F.col("weight_pos"), F.col("total_count"), tiles).alias("weight_group"),
    )


def country_codes(t: Tables) -> DataFrame:
    """Each country's letter code and numeric code as separate rows, letter code first.

    Countries are the distinct country columns of the cities table.  A null
    code gives no row; the numeric code is written as plain digits.
    Columns: country_id, country_name, code; sorted by country_id, then kind.
    """
    countries = t.cities.select("country_id", "country_name", "iso_alpha3_code",
                                F.col("iso_numeric_code").cast("string").alias("iso_numeric_code")).distinct()
    codes = unpivot_non_null(countries, ["country_id", "country_name"],
                             ["iso_alpha3_code", "iso_numeric_code"], "kind", "code")
    return (codes.orderBy("country_id", "kind")
                 .select("country_id", "country_name", "code"))
