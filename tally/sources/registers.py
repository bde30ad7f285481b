"""The register landing log: selecting current files and parsing their JSON bodies.

``register_files`` holds one row per delivered file: file_id, file_name, closed_at (event
time), arrived_at (processing time) and body (one JSON document). A file is a data file when
its name ends in ``.json`` and starts with neither ``_`` nor ``.``. A name may be delivered
more than once; only its latest delivery (greatest arrived_at, then greatest file_id) counts.

Scale notes. Bodies are the bulk of the bytes, so they aren't shuffled to pick the latest
delivery: the choice is made on the three small key columns, producing the set of *stale*
deliveries, which is then removed from the full rows. That set is broadcast only after its
row count is checked against a bound; above the bound the removal is a sort-merge anti join.
Parsing, unnesting and valuation all happen inside the scan's tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import schemas
from tally.operators.joins import BROADCAST_ROW_LIMIT, join_checked
from tally.workspace import checkpoint_dir


def read_register_files(spark: SparkSession, path: str) -> DataFrame:
    """The landing log stored as Parquet."""
    return spark.read.parquet(path)


def read_register_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """A folder of register JSON files in the landing-log shape, one row per file.

    Only ``*.json`` files are read (Spark also skips names starting with ``_`` or ``.``);
    each file is read whole, so pretty-printed documents parse as one. file_name is the
    file's name, or with ``recursive`` its path below the folder, so that equal names in different
    folders are different files; file_id a 64-bit hash of its full path, and closed_at and arrived_at its
    modification time. The result feeds ``tally.plans.sales`` and the sales job like the
    landing log does.
    """
    raw = (spark.read.options(pathGlobFilter="*.json", recursiveFileLookup=recursive)
                .text(folder, wholetext=True))
    name = F.col("_metadata.file_name")
    if recursive:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        root = fs.makeQualified(path).toUri().getPath().rstrip("/")
        name = F.substring_index(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), f"{root}/", -1)
    return raw.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        name.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("closed_at"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("body"))


def is_data_file(name="file_name") -> Column:
    """True for register data files: ``*.json`` not starting with ``_`` or ``.``."""
    c = F.substring_index(name, "/", -1)
    return c.endswith(".json") & ~c.startswith("_") & ~c.startswith(".")


def stale_deliveries(files: DataFrame, broadcast_row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """file_id of every data-file delivery superseded by a later one of the same name.

    Only file_id, file_name and arrived_at are read. One partial aggregate per name counts
    deliveries and keeps the latest (max of (arrived_at, file_id)), so a name delivered very
    many times is combined on the map side. Only names delivered more than once (normally a
    small share) are kept, checkpointed, and matched back to their deliveries with a
    size-checked broadcast join; the result is checkpointed too, so later plans read it
    instead of recomputing it.
    """
    checkpoint_dir(files.sparkSession)
    keys = files.where(is_data_file()).select("file_id", "file_name", "arrived_at")
    repeated = (keys.groupBy("file_name")
                    .agg(F.count(F.lit(1)).alias("_deliveries"),
                         F.max(F.struct("arrived_at", "file_id")).alias("_latest"))
                    .where(F.col("_deliveries") >= 2)
                    .select("file_name", F.col("_latest.file_id").alias("_keep"))
                    .checkpoint(eager=True))
    stale = (join_checked(keys.select("file_id", "file_name"), repeated, "file_name", "inner",
                          broadcast_row_limit, materialize=False)
             .where(F.col("file_id") != F.col("_keep"))
             .select("file_id"))
    return stale.checkpoint(eager=True)


def current_files(files: DataFrame, broadcast_row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Data files in their latest delivery, all columns kept.

    The stale deliveries (``stale_deliveries``, already checkpointed) are counted and
    broadcast when there are at most ``broadcast_row_limit``, and the bodies stay in their scan
    tasks. Beyond that they are removed with a shuffle anti join, which moves the bodies once.
    """
    stale = stale_deliveries(files, broadcast_row_limit)
    return join_checked(files.where(is_data_file()), stale, "file_id", "left_anti",
                        broadcast_row_limit, materialize=False)


# Everything up to the next bare number, strings skipped whole, then the number.
_BARE_NUMBER = (r'\G((?:[^-0-9"]++|"(?:[^"\\]++|\\.)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=[\s,}\]]))')


def parse_documents(current: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Parse each body with the fixed register schema.

    Adds ``register_id`` (numero_caja as text), ``purchases`` (compras) and ``malformed``: true
    when the body is not exactly one JSON object or a field has the wrong shape (compras, a
    purchase or an item not a list/object). Missing or NULL fields, junk inside strings and extra
    fields do not make a file malformed. ``purchases`` and ``register_id`` are NULL for malformed
    files, so unnesting them yields nothing without a separate filter. With ``mode`` FAILFAST a
    malformed file raises an error that names it.

    Unquoted numbers keep their literal text: they are quoted before parsing, as the parser would
    print their value instead. The body is parsed as the only element of a list, and a field after
    that list must be reached, so text behind the document makes it malformed, also text that would
    close the list and open another.

    The parsed document goes through a one-element ``inline`` generator. Without it the
    optimizer would substitute the ``from_json`` call into every later predicate it pushes
    toward the scan (the implicit non-empty check of each explode, the malformed test), and
    each body would be parsed several times per row.
    """
    quoted = F.regexp_replace("body", _BARE_NUMBER, '$1"$2"')
    wrapped = F.concat(F.lit('{"documents":['), quoted, F.lit('],"end":"1"}'))
    # A body that closes the list itself needs a further field to open another one.
    alone = F.when(F.col("_text").rlike(r'\]\s*+,\s*+"(?!end":"1"}$)'), F.array_size(F.json_object_keys("_text")) == 2).otherwise(True)
    parsed_body = F.from_json("_text", schemas.REGISTER_DOCUMENT_CHECKED, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT_FIELD,
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    kept = [c for c in current.columns if c != "body"]
    parsed = (current.select(*kept, wrapped.alias("_text"))
              .select(*kept, F.inline(F.array(F.struct(parsed_body.alias("_doc"), alone.alias("_alone"))))))
    document = F.get("_doc.documents", F.lit(0))
    one = (F.size("_doc.documents") == 1) & document.isNotNull() & F.col("_doc.end").isNotNull() & F.col("_alone")
    malformed = ~F.coalesce(one, F.lit(False)) | F.col(f"_doc.{schemas.CORRUPT_FIELD}").isNotNull()
    if mode == "FAILFAST":
        malformed = F.when(malformed, F.raise_error(F.concat(F.lit("malformed register file "), F.col("file_name"))).cast("boolean")).otherwise(False)
    return parsed.select(
        *kept,
        F.when(~malformed, document["numero_caja"]).alias("register_id"),
        F.when(~malformed, document["compras"]).alias("purchases"),
        malformed.alias("malformed"))
