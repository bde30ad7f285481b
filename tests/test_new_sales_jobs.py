"""Day close, products bought together, and totals that never shuffle bodies.

Register documents, file names and products are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tally import reports
from tally.plans import baskets, day_close, sales
from tests.helpers import T0, item, register_files, rows

HOUR = dt.timedelta(hours=1)


def landing_log(seed=1):
    """Files of six days, some late, some delivered again with other sales or for another day."""
    rng = random.Random(seed)
    docs = []
    for i in range(90):
        closed = T0 + rng.randint(0, 5 * 24) * HOUR
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            body = {"numero_caja": rng.choice(["1", "2", None]), "compras": [[item("tea", "2", str(rng.randint(1, 9)))]] * rng.randint(0, 2)}
            docs.append((f"r{i}.json", "{broken" if rng.random() < 0.05 else body, closed, closed + rng.choice([0, 1, 20, 40, 48, 80]) * HOUR))
            closed += rng.choice([0, 0, 24]) * HOUR
    return docs + [("late.txt", {"numero_caja": "1"}, T0, T0)]


def by_definition(files):
    """The daily report over what had arrived at each day's close, beside the one over everything."""
    daily = lambda part: {(r.register_id, r.day): r.sales or 0 for r in sales.daily_register_sales(sales.valued_lines(sales.documents(part))).collect()}
    final, closed = daily(files), {}
    for day in {(T0 + n * 24 * HOUR).date() for n in range(9)}:
        moment = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=2)
        closed |= {key: value for key, value in daily(files.where(F.col("arrived_at") < F.lit(moment))).items() if key[1] == day}
    return sorted(((r, d, closed.get((r, d), 0), final.get((r, d), 0), final.get((r, d), 0) - closed.get((r, d), 0))
                   for r, d in {*closed, *final}), key=str)


def test_days_close_with_what_had_arrived(spark, tmp_path):
    files = register_files(spark, landing_log())
    paths = [str(tmp_path / name) for name in ("closed", "corrections", "quarantine")]
    result = day_close.sales_day_close_job(files, *paths)
    expected = by_definition(files)
    assert sorted(map(tuple, result.collect()), key=str) == expected
    assert rows(spark.read.parquet(paths[1])) == rows(result.where("correction != 0")) != []
    assert rows(spark.read.parquet(paths[2])) == rows(sales.malformed_files(sales.documents(files)))


def test_closed_days_stay_as_they_were_written(spark, tmp_path):
    docs = [("a.json", {"numero_caja": "1", "compras": [[item("tea", "1", "10")]]}, T0, T0 + HOUR),
            ("b.json", {"numero_caja": "1", "compras": [[item("tea", "1", "5")]]}, T0 + 72 * HOUR, T0 + 73 * HOUR)]
    paths = [str(tmp_path / name) for name in ("closed", "corrections", "quarantine")]
    day, later = T0.date(), T0.date() + dt.timedelta(days=3)
    first = day_close.sales_day_close_job(register_files(spark, docs), *paths)
    assert sorted(map(tuple, first.collect())) == [("1", day, 10, 10, 0), ("1", later, 5, 5, 0)]
    # The first file comes again with an earlier time stamp than the close, and once more afterwards.
    docs += [("a.json", {"numero_caja": "1", "compras": [[item("tea", "1", "12")]]}, T0, T0 + 2 * HOUR),
             ("a.json", {"numero_caja": "1", "compras": [[item("tea", "1", "17")]]}, T0, T0 + 90 * HOUR)]
    second = day_close.sales_day_close_job(register_files(spark, docs), *paths)
    assert sorted(map(tuple, second.collect())) == [("1", day, 10, 17, 7), ("1", later, 5, 5, 0)]
    assert rows(spark.read.parquet(paths[1]).select("correction")) == [(7,)]


def test_pairs_of_products_match_plain_counting(spark):
    rng = random.Random(4)
    names = [f"p{i}" for i in range(30)] + ["Tea", "tea", None]
    purchases = [[item(rng.choice(names), "1", "x") for _ in range(rng.randint(0, 6))] for _ in range(400)]
    purchases += [None, [item(f"q{i}", "1", "1") for i in range(1500)], [item("tea", "1", "1"), item("tea", "2", "1")]]
    files = register_files(spark, [(f"f{i}.json", {"numero_caja": "1", "compras": purchases[i::5]}) for i in range(5)])
    sets = [{it["nombre"] for it in p} - {None} for p in purchases if p]
    single, pair = Counter(n for s in sets for n in s), Counter(c for s in sets for c in combinations(sorted(s), 2))
    expected = [(a, b, n, single[a], single[b], round(n * len(sets) / (single[a] * single[b]), 9))
                for (a, b), n in pair.items() if 1000 * n >= 8 * len(sets)]
    assert rows(baskets.products_bought_together(sales.documents(files), per_mille=8)) == sorted(expected)
    assert baskets.products_bought_together(sales.documents(files.limit(0))).collect() == []


def exchanged_columns(df):
    """What each exchange of the plan carries."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    parts = df._jdf.queryExecution().explainString(mode).split("\n\n")
    return [line for part in parts if "Exchange" in part.split("\n")[0] for line in part.split("\n") if line.startswith("Input")]


def test_totals_drop_superseded_deliveries_without_shuffling_bodies(spark, sf001):
    files = reports.table(spark, sf001, "register_files")
    for total in (sales.register_totals, sales.product_totals, sales.register_product_totals):
        late = total(sales.lines_to_total(files, broadcast_row_limit=0))
        carried = exchanged_columns(late)
        assert carried and not any("body" in line or "purchase" in line or "_text" in line for line in carried)
        assert rows(late) == rows(total(sales.lines_to_total(files)))
