"""Input schemas, file-format field names, report headers and metric labels."""

from pyspark.sql import types as T

# Registrar exports: headerless CSV read by position, every field nullable.
STUDENTS = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("program", T.StringType()),
])
COURSES = T.StructType([
    T.StructField("course_id", T.LongType()),
    T.StructField("credits", T.IntegerType()),
    T.StructField("program", T.StringType()),
])
GRADES = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("course_id", T.LongType()),
    T.StructField("grade", T.IntegerType()),
])

# Register documents as the registers write them. The field names are fixed by the
# register software: numero_caja is the register id, compras the list of purchases,
# and each item carries nombre (product), cantidad (quantity), precio_unitario (unit price).
# Every leaf is read as text so that quoted and unquoted numbers both survive.
CORRUPT_FIELD = "_corrupt_record"
ITEM = T.StructType([
    T.StructField("nombre", T.StringType()),
    T.StructField("cantidad", T.StringType()),
    T.StructField("precio_unitario", T.StringType()),
])
REGISTER_DOCUMENT = T.StructType([
    T.StructField("numero_caja", T.StringType()),
    T.StructField("compras", T.ArrayType(T.ArrayType(ITEM))),
])
# A body as the parser gets it: the only document of a list, then a field that closes it.
REGISTER_DOCUMENT_CHECKED = T.StructType([
    T.StructField("documents", T.ArrayType(REGISTER_DOCUMENT)), T.StructField("end", T.StringType()),
    T.StructField(CORRUPT_FIELD, T.StringType())])

# Landing log of register files, one row per delivered file.
REGISTER_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Report headers of the sales job's CSV files (file name -> header fields).
PRODUCT_REPORT = ("total_productos.csv", ("Nombre", "Total"))
REGISTER_REPORT = ("total_cajas.csv", ("numero_caja", "Total Caja"))
METRICS_REPORT = ("metricas.csv", ("Metricas", "Valor"))

# Headline metric labels, in report order.
METRIC_LABELS = (
    "caja_mas_ventas",
    "caja_menos_ventas",
    "percen_25_cajas",
    "percen_50_cajas",
    "percen_75_cajas",
    "prod_mas_vendido",
    "prod_mayor_ingreso",
)

# Positional percentiles reported for registers and programs.
QUARTILE_PCTS = (25, 50, 75)
