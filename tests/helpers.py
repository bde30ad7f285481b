import datetime as dt
import decimal
import json

from pyspark.sql import types as T

from tally import schemas


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(relation):
    return sorted((tuple(normalise(v) for v in r) for r in relation.fetchall()), key=_key)


T0 = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)


def register_files(spark, docs):
    """Landing-log rows from (file_name, body) pairs or (file_name, body, closed, arrived)
    tuples; bodies given as Python objects are serialised to JSON."""
    out = []
    for i, d in enumerate(docs, start=1):
        name, body = d[0], d[1]
        closed = d[2] if len(d) > 2 else T0
        arrived = d[3] if len(d) > 3 else closed + dt.timedelta(minutes=5)
        text = body if isinstance(body, str) else json.dumps(body)
        out.append((i, name, closed, arrived, text))
    return spark.createDataFrame(out, schemas.REGISTER_FILES)


def item(product, quantity, price):
    return {"nombre": product, "cantidad": quantity, "precio_unitario": price}


ACADEMIC_SCHEMAS = {"students": schemas.STUDENTS, "courses": schemas.COURSES, "grades": schemas.GRADES}


def frame(spark, name, data):
    return spark.createDataFrame(data, ACADEMIC_SCHEMAS[name])


LONG_PAIR = T.StructType([T.StructField("register_id", T.StringType()),
                          T.StructField("sales", T.LongType())])
