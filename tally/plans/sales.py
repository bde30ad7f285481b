"""Sales reports over register documents.

``documents`` turns a landing log (``tally.sources.registers``: the Parquet log, or a folder of
JSON files read with ``read_register_folder``) into one row per current data file with
``register_id``, ``purchases`` (a list of purchases, each a list of items) and ``malformed``.
Malformed files are quarantined and contribute nothing. Items keep their raw text; values are
computed with the exact number rule of ``tally.functions.amount``:

* line_total = quantity x unit_price, exact, truncated toward zero per line;
* units      = sum of quantities, truncated after summing;
* revenue / sales = sums of the given line totals (never recomputed).

Products and register ids are grouped exactly as written: case, spaces and Unicode form all
distinguish, and NULL is a value of its own. Ties in single-winner reports go to the smaller
key in byte order, NULL first.

Scale notes. Unnesting and valuation run inside the scan tasks; every total is a partial
aggregate, so the busiest register and the best-selling product are combined on the map side
before the shuffle. Per-purchase values are computed inside each document with higher-order
functions and need no shuffle at all.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally import schemas
from tally.functions import amount, exact_sum, normalized_name, truncate_to_long, utc_day
from tally.operators import (
    approx_distinct_with_total, approx_quantiles, heavy_hitters, leading_rows,
    positional_percentiles, top_n_with_ties,
)
from tally.operators.joins import BROADCAST_ROW_LIMIT
from tally.sources.registers import current_files, is_data_file, parse_documents, stale_deliveries
from tally.workspace import checkpoint_dir

ITEM_COLUMNS = ["file_id", "register_id", "purchase_pos", "item_pos", "quantity", "product", "unit_price"]


def documents(files: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Current data files of the landing log, parsed. Malformed ones are flagged, not dropped; in
    mode FAILFAST the first one raises an error."""
    return parse_documents(current_files(files), mode)


def well_formed(docs: DataFrame) -> DataFrame:
    """Documents that parsed; their purchase lists may still be NULL or empty."""
    return docs.where(~F.col("malformed"))


def document_sizes(docs: DataFrame, keep=()) -> DataFrame:
    """One row per well-formed file: file_id, file_name, register_id, n_purchases, n_items
    (plus the ``keep`` columns).

    n_purchases counts every element of the purchase list (NULL and empty ones included);
    n_items counts the items of non-NULL purchases. Both are NULL when the list is missing.
    """
    purchases = F.col("purchases")
    # size() of a NULL list is NULL under ANSI mode but -1 without it; count NULL purchases as 0.
    n_items = F.aggregate(purchases, F.lit(0),
                          lambda acc, p: acc + F.when(p.isNull(), F.lit(0)).otherwise(F.size(p)))
    return well_formed(docs).select(
        "file_id", "file_name", "register_id", *keep,
        F.when(purchases.isNotNull(), F.size(purchases)).cast("int").alias("n_purchases"),
        F.when(purchases.isNotNull(), n_items).cast("int").alias("n_items"))


def malformed_files(docs: DataFrame) -> DataFrame:
    """Quarantine list: current files whose body is not a register document."""
    return docs.where(F.col("malformed")).select("file_id", "file_name", "arrived_at")


def purchases(docs: DataFrame) -> DataFrame:
    """One row per purchase: file_id, register_id, purchase_pos (0-based), n_items
    (0 for an empty purchase, NULL for a NULL one)."""
    exploded = well_formed(docs).select(
        "file_id", "register_id", F.posexplode("purchases").alias("purchase_pos", "_purchase"))
    return exploded.select(
        "file_id", "register_id", F.col("purchase_pos").cast("int"),
        F.when(F.col("_purchase").isNotNull(), F.size("_purchase")).cast("int").alias("n_items"))


def _items(docs: DataFrame) -> DataFrame:
    by_purchase = well_formed(docs).select(
        "file_id", "register_id", "closed_at",
        F.posexplode("purchases").alias("purchase_pos", "_purchase"))
    by_item = by_purchase.select(
        "file_id", "register_id", "closed_at", "purchase_pos",
        F.posexplode("_purchase").alias("item_pos", "_item"))
    return by_item.select(
        "file_id", "register_id", "closed_at",
        F.col("purchase_pos").cast("int"), F.col("item_pos").cast("int"),
        F.col("_item.cantidad").alias("quantity"),
        F.col("_item.nombre").alias("product"),
        F.col("_item.precio_unitario").alias("unit_price"))


def items(docs: DataFrame) -> DataFrame:
    """One row per item of every non-NULL purchase, raw fields as text."""
    return _items(docs).select(*ITEM_COLUMNS)


def valued_lines(docs: DataFrame) -> DataFrame:
    """Item rows plus ``sold`` (the quantity as a number) and line_total, keeping closed_at for
    day-level reports.

    Numbers, product and whole value are columns of their own, so that each is computed once.
    """
    numbers = _items(docs).withColumns({"sold": amount("quantity"), "_price": amount("unit_price")})
    return (numbers.withColumn("_value", F.col("sold") * F.col("_price"))
                   .withColumn("line_total", truncate_to_long("_value")).drop("_price", "_value"))


def lines_to_total(files: DataFrame, broadcast_row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows whose ``sold`` and ``line_total`` add up to the totals of registers and products.

    Up to ``broadcast_row_limit`` superseded deliveries are dropped before parsing, and the rows are
    the item lines. Beyond it every delivery is reduced to its totals per register and product where
    it is read, and those of superseded ones are dropped then: bodies are never shuffled.
    """
    stale = stale_deliveries(files, broadcast_row_limit)
    data = files.where(is_data_file())
    if stale.count() <= broadcast_row_limit:
        return valued_lines(parse_documents(data.join(F.broadcast(stale), "file_id", "left_anti")))
    per_file = (valued_lines(parse_documents(data)).groupBy("file_id", "register_id", "product")
                .agg(F.sum("sold").alias("sold"), F.sum(F.col("line_total").cast("decimal(19,0)")).alias("line_total")))
    # An anti join would be moved below the aggregate, onto every item line.
    return (per_file.join(stale.withColumn("_stale", F.lit(True)), "file_id", "left")
                    .where(F.col("_stale").isNull()).drop("_stale"))


def line_totals(lines: DataFrame) -> DataFrame:
    """Item rows with their line_total, in the published column order."""
    return lines.select(*ITEM_COLUMNS, "line_total")


def invalid_items(lines: DataFrame) -> DataFrame:
    """Lines whose value cannot be computed, reason "quantity" or else "unit_price"."""
    reason = F.when(amount("quantity").isNull(), "quantity").otherwise("unit_price")
    return (lines.where(F.col("line_total").isNull())
                 .select("file_id", "purchase_pos", "item_pos", "register_id", "product",
                         "quantity", "unit_price", reason.alias("reason")))


def purchase_totals(docs: DataFrame) -> DataFrame:
    """Per purchase with at least one item: n_items and the sum of its line totals.

    Computed inside each document with higher-order functions, so no shuffle is needed.
    """
    exploded = well_formed(docs).select(
        "file_id", "register_id", F.posexplode("purchases").alias("purchase_pos", "_purchase"))
    # One step each for the product and the whole value, so that the product is computed once.
    products = F.transform("_purchase", lambda it: amount(it["cantidad"]) * amount(it["precio_unitario"]))
    values = F.transform(products, truncate_to_long)
    # Summed as a 38-digit decimal, then narrowed.
    wide = "decimal(38,0)"
    total = F.aggregate(values, F.lit(None).cast(wide),
                        lambda acc, v: F.when(v.isNull(), acc)
                                        .otherwise(F.coalesce(acc, F.lit(0).cast(wide)) + v.cast(wide)),
                        truncate_to_long)
    return (exploded.where(F.col("_purchase").isNotNull() & (F.size("_purchase") > 0))
                    .select("file_id", F.col("purchase_pos").cast("int"), "register_id",
                            F.size("_purchase").cast("long").alias("n_items"),
                            total.alias("value")))


def basket_sizes(purchase_rows: DataFrame) -> DataFrame:
    """Number of purchases per basket size."""
    return purchase_rows.groupBy("n_items").agg(F.count(F.lit(1)).alias("purchases"))


def _units():
    """Exact sum of parsed quantities, truncated after summing."""
    return truncate_to_long(F.sum("sold")).alias("units")


def _revenue(name: str = "revenue"):
    """Sum of the given line totals (NULL if none)."""
    return exact_sum("line_total").alias(name)


def product_totals(lines: DataFrame) -> DataFrame:
    """Per product: units (exact sum of quantities, truncated) and revenue, one aggregate."""
    return lines.groupBy("product").agg(_units(), _revenue())


def register_totals(lines: DataFrame) -> DataFrame:
    """Per register id: sales = sum of its line totals."""
    return lines.groupBy("register_id").agg(_revenue("sales"))


def sales_summary(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register totals and product totals from one pass over the lines.

    A single grouping-sets aggregate (register_id) / (product) reads and values the
    documents once and shuffles only partial sums. The small result is checkpointed to the
    shared checkpoint folder (eagerly), so the reports and winners derived from it never
    parse the documents again and survive the loss of an executor.
    Returns (register totals, product totals).
    """
    checkpoint_dir(lines.sparkSession)
    both = (lines.groupingSets([["register_id"], ["product"]], "register_id", "product")
                 .agg(_units(), _revenue(), F.grouping_id().alias("_set"))
                 .checkpoint(eager=True))
    totals = both.where(F.col("_set") == 1).select("register_id", F.col("revenue").alias("sales"))
    products = both.where(F.col("_set") == 2).select("product", "units", "revenue")
    return totals, products


def document_lines(docs: DataFrame) -> DataFrame:
    """Valued item lines of all documents, malformed ones too; a document without items has one row
    with ``is_item`` false, so that every file is seen."""
    by_purchase = docs.select("file_id", "file_name", "arrived_at", "closed_at", "malformed", "register_id",
                              F.explode_outer("purchases").alias("_purchase"))
    rows = by_purchase.select("*", F.posexplode_outer("_purchase").alias("_pos", "_item"))
    return (rows.withColumns({"product": F.col("_item.nombre"), "sold": amount("_item.cantidad"), "_price": amount("_item.precio_unitario")})
                .withColumn("_value", F.col("sold") * F.col("_price"))
                .select("file_id", "file_name", "arrived_at", "closed_at", "malformed", "register_id", "product", "sold",
                        truncate_to_long("_value").alias("line_total"), F.col("_pos").isNotNull().alias("is_item")))


def job_summary(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Register totals, product totals and the malformed-file list from one parse.

    Every document contributes its item lines; a document without items (malformed, or with
    no purchases) contributes one marker row that counts as no line. One grouping-sets
    aggregate forms three sets: per register, per product, and per malformed file (all other
    rows fall into a single NULL group). Registers and products without item lines are
    dropped, as in ``register_totals`` and ``product_totals``. The small result is
    checkpointed, so the bodies are parsed once for all three outputs.
    Returns (register totals, product totals, malformed files).
    """
    checkpoint_dir(docs.sparkSession)
    bad = F.col("malformed")
    prepared = document_lines(docs).select(
        "register_id", "product", "sold", "line_total", "is_item",
        F.when(bad, F.col("file_id")).alias("_bad_id"),
        F.when(bad, F.col("file_name")).alias("_bad_name"),
        F.when(bad, F.col("arrived_at")).alias("_bad_arrived"))
    keys = ["register_id", "product", "_bad_id", "_bad_name", "_bad_arrived"]
    sets = (prepared.groupingSets([["register_id"], ["product"], ["_bad_id", "_bad_name", "_bad_arrived"]], *keys)
                    .agg(_units(), _revenue(), F.count_if("is_item").alias("_lines"),
                         F.grouping_id().alias("_set"))
                    .checkpoint(eager=True))
    # grouping_id has one bit per key, first key highest; a set's own keys are 0 bits.
    per_register, per_product, per_bad_file = 0b01111, 0b10111, 0b11000
    with_lines = F.col("_lines") > 0
    totals = (sets.where((F.col("_set") == per_register) & with_lines)
                  .select("register_id", F.col("revenue").alias("sales")))
    products = (sets.where((F.col("_set") == per_product) & with_lines)
                    .select("product", "units", "revenue"))
    malformed = (sets.where((F.col("_set") == per_bad_file) & F.col("_bad_id").isNotNull())
                     .select(F.col("_bad_id").alias("file_id"), F.col("_bad_name").alias("file_name"),
                             F.col("_bad_arrived").alias("arrived_at")))
    return totals, products, malformed


def register_product_totals(lines: DataFrame) -> DataFrame:
    """Per (register_id, product): units and revenue."""
    return lines.groupBy("register_id", "product").agg(_units(), _revenue())


def top_products_per_register(pairs: DataFrame, n: int = 3) -> DataFrame:
    """Each register's products ranked at most ``n`` by revenue, ties kept."""
    ranked = top_n_with_ties(pairs, ["register_id"], "revenue", n)
    return ranked.select("register_id", "product", "revenue", "rank")


def _winner(df: DataFrame, order) -> DataFrame:
    """First row under ``order``: a distributed top-1 (each task keeps its own best row)."""
    return df.orderBy(*order).limit(1)


def top_register(totals: DataFrame) -> DataFrame:
    """Register with the highest sales; NULL sales rank lowest; ties to the smaller id."""
    return _winner(totals.select("register_id", "sales"),
                   [F.desc_nulls_last("sales"), F.asc_nulls_first("register_id")])


def bottom_register(totals: DataFrame) -> DataFrame:
    """Register with the lowest sales, NULL sales counting lowest; ties to the smaller id."""
    return _winner(totals.select("register_id", "sales"),
                   [F.asc_nulls_first("sales"), F.asc_nulls_first("register_id")])


def top_product(products: DataFrame, measure: str) -> DataFrame:
    """Product with the greatest ``measure`` (units or revenue); NULL ranks lowest; ties to
    the smaller name."""
    return _winner(products.select("product", measure),
                   [F.desc_nulls_last(measure), F.asc_nulls_first("product")])


def register_percentiles(totals: DataFrame, pcts=schemas.QUARTILE_PCTS) -> DataFrame:
    """Registers at positional percentiles of sales (ascending, NULL first, then id)."""
    order = [F.asc_nulls_first("sales"), F.asc_nulls_first("register_id")]
    return positional_percentiles(totals, [], order, pcts).select("pct", "register_id", "sales")


def sales_metrics(totals: DataFrame, products: DataFrame) -> DataFrame:
    """The seven headline metrics as (metric, value); value is a register id or product name,
    NULL when the winner's key is NULL or there is no data. Rows come in report order."""
    found = (top_register(totals).select(F.lit("caja_mas_ventas").alias("metric"), F.col("register_id").alias("value"))
             .unionByName(bottom_register(totals).select(F.lit("caja_menos_ventas").alias("metric"), F.col("register_id").alias("value")))
             .unionByName(register_percentiles(totals).select(
                 F.concat(F.lit("percen_"), F.col("pct").cast("string"), F.lit("_cajas")).alias("metric"),
                 F.col("register_id").alias("value")))
             .unionByName(top_product(products, "units").select(F.lit("prod_mas_vendido").alias("metric"), F.col("product").alias("value")))
             .unionByName(top_product(products, "revenue").select(F.lit("prod_mayor_ingreso").alias("metric"), F.col("product").alias("value"))))
    names = F.array(*[F.lit(m) for m in schemas.METRIC_LABELS])
    labels = totals.sparkSession.range(len(schemas.METRIC_LABELS)).select(
        F.col("id").cast("int").alias("_ord"),
        F.element_at(names, F.col("id").cast("int") + 1).alias("metric"))
    return labels.join(found, "metric", "left").orderBy("_ord").select("metric", "value")


def product_leaderboard(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, with units and 1-based position."""
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_first("product")]
    return leading_rows(products, order, n).select("pos", "product", "revenue", "units")


def daily_register_sales(lines: DataFrame) -> DataFrame:
    """Sales and contributing files per register per UTC day of closing.

    Lines are first combined per file (all lines of a file sit in one task), then per day.
    """
    per_file = (lines.groupBy("file_id", "register_id", "closed_at")
                     .agg(exact_sum("line_total").alias("_sales")))
    return (per_file.groupBy("register_id", utc_day("closed_at").alias("day"))
                    .agg(exact_sum("_sales").alias("sales"), F.count(F.lit(1)).alias("files")))


def late_files(current: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Current files (malformed included) that arrived more than ``max_delay_hours`` after
    they were closed."""
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("closed_at")
    return (current.where(delay_micros > F.lit(int(max_delay_hours * 3_600_000_000)))
                   .select("file_id", "file_name", "closed_at", "arrived_at",
                           (delay_micros / F.lit(3_600_000_000.0)).alias("delay_hours")))


def product_name_variants(lines: DataFrame) -> DataFrame:
    """Product spellings whose NFC, case- and space-folded form is shared with another one."""
    spellings = (lines.where(F.col("product").isNotNull())
                      .groupBy("product").agg(F.count(F.lit(1)).alias("lines"))
                      .withColumn("norm", normalized_name("product")))
    shared = spellings.withColumn("_spellings", F.count(F.lit(1)).over(Window.partitionBy("norm")))
    return shared.where(F.col("_spellings") >= 2).select("norm", "product", "lines")


def closed_between(sizes_with_time: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Rows whose closed_at lies in [start, end) (either bound optional, UTC instants)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("closed_at") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("closed_at") < F.lit(end))
    return sizes_with_time.where(cond)


def union_batches(batches: dict) -> DataFrame:
    """Union of separately loaded batches with a ``batch`` label, duplicates kept."""
    labelled = [df.withColumn("batch", F.lit(label)) for label, df in batches.items()]
    out = labelled[0]
    for df in labelled[1:]:
        out = out.unionByName(df)
    return out


def register_count(totals: DataFrame) -> DataFrame:
    """Number of registers (one row; 0 without data)."""
    return totals.agg(F.count(F.lit(1)).alias("n"))


def register_sales_quantiles_approx(totals: DataFrame, pcts=schemas.QUARTILE_PCTS) -> DataFrame:
    """Approximate quartiles of register sales (rank error at most 1/10000 of the count)."""
    return approx_quantiles(totals, [], "sales", pcts).select("pct", "value")


def distinct_products_approx(lines: DataFrame) -> DataFrame:
    """Approximate distinct product names per register and overall (HyperLogLog sketches)."""
    est = approx_distinct_with_total(lines, "register_id", "product", count_col="products")
    return est.select(F.when(F.col("scope") == "group", "register").otherwise("all").alias("scope"),
                      "register_id", "products")


def top_products_approx(lines: DataFrame, counters: int = 1000, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter products by units sold (positive quantities), with error bounds."""
    weighted = lines.select("product", F.col("sold").alias("_units"))
    return heavy_hitters(weighted, "product", "_units", counters, min_share).select(
        "product", F.col("estimate").alias("units_estimate"), "max_error", "share")


def register_basket_stats(purchase_rows: DataFrame) -> DataFrame:
    """Per register: purchases with items, their items, mean items per purchase, and the mean
    and largest purchase value (over purchases whose value is known)."""
    return purchase_rows.groupBy("register_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("n_items").alias("items"),
        F.avg("n_items").alias("mean_items"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"))


def product_price_points(lines: DataFrame) -> DataFrame:
    """Per product: lines with a valid unit price, how many distinct prices it sold at, and
    the lowest and highest price. Price belongs to the line, so one product may have many."""
    priced = lines.select("product", amount("unit_price").alias("_price")).where(F.col("_price").isNotNull())
    return priced.groupBy("product").agg(
        F.count(F.lit(1)).alias("priced_lines"),
        F.countDistinct("_price").alias("prices"),
        F.min("_price").alias("min_price"),
        F.max("_price").alias("max_price"))


def redelivered_files(files: DataFrame) -> DataFrame:
    """File names received more than once: deliveries, first and last arrival, the file_id
    that counts (latest delivery) and whether the deliveries' bodies differ.

    Bodies are compared by a 64-bit hash, so only key columns and hashes are shuffled.
    """
    keyed = files.select("file_name", "file_id", "arrived_at", F.xxhash64("body").alias("_body"))
    return (keyed.groupBy("file_name")
                 .agg(F.count(F.lit(1)).alias("deliveries"),
                      F.min("arrived_at").alias("first_arrived"),
                      F.max("arrived_at").alias("last_arrived"),
                      F.max(F.struct("arrived_at", "file_id")).alias("_latest"),
                      (F.countDistinct("_body") > 1).alias("bodies_differ"))
                 .where(F.col("deliveries") >= 2)
                 .select("file_name", "deliveries", "first_arrived", "last_arrived",
                         F.col("_latest.file_id").alias("kept_file_id"), "bodies_differ"))


def register_arrival_delays(current: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per register id of the current data files (malformed ones count under a NULL id):
    files, files arriving more than ``late_hours`` after closing, and the mean and largest
    delay in hours."""
    docs = parse_documents(current)
    delay = (F.unix_micros("arrived_at") - F.unix_micros("closed_at")) / F.lit(3_600_000_000.0)
    return (docs.select("register_id", delay.alias("_delay"))
                .groupBy("register_id")
                .agg(F.count(F.lit(1)).alias("files"),
                     F.count(F.when(F.col("_delay") > F.lit(late_hours), True)).alias("late_files"),
                     F.avg("_delay").alias("mean_delay_hours"),
                     F.max("_delay").alias("max_delay_hours")))
