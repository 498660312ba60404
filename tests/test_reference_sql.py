import math
import os

import duckdb
import pytest

from sensorgrid.plans import seeds, spatial

CASES = [
    (seeds.first_n_seeds, seeds.FIRST_N_SEEDS_SQL, ["line_no"]),
    (seeds.dedupe_survey_lines, seeds.DEDUPE_SURVEY_LINES_SQL, ["line_no"]),
    (spatial.survey_heatmap, spatial.SURVEY_HEATMAP_SQL, ["cell_lat", "cell_lon"]),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


@pytest.mark.parametrize("job,sql,key", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, data_root, job, sql, key, folder):
    base = os.path.join(data_root, folder)
    got = job(spark, base).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW survey_log AS SELECT * FROM read_parquet('{base}/survey_log.parquet')")
    exp = con.execute(sql).df()
    assert list(got.columns) == list(exp.columns)
    g = sorted(tuple(_norm(v) for v in row) for row in got.sort_values(key).itertuples(index=False))
    e = sorted(tuple(_norm(v) for v in row) for row in exp.sort_values(key).itertuples(index=False))
    assert len(g) == len(e)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-9 * max(1.0, abs(y))
            else:
                assert (x is None and (y is None or (isinstance(y, float) and math.isnan(y)))) or x == y
