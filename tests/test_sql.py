import pytest

from clickloom.plans.sql import run_sql, run_sql_file
from tests.helpers import assert_same

TABLES = ["orders", "customer", "nation"]


@pytest.fixture(scope="module")
def bound(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    return d, {t: spark.read.parquet(f"{d}/{t}.parquet") for t in TABLES}


PASS_THROUGH = {
    "join": """
        SELECT n.n_name, count(*) AS orders, round(sum(o.o_totalprice), 2) AS total
        FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
        GROUP BY n.n_name""",
    "window": """
        SELECT o_orderkey, o_custkey,
               row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey) AS rn
        FROM orders""",
    "rollup": """
        SELECT o_orderstatus, o_orderpriority, count(*) AS n
        FROM orders GROUP BY ROLLUP (o_orderstatus, o_orderpriority)""",
    "top_k": """
        SELECT o_orderkey, o_totalprice FROM orders ORDER BY o_totalprice DESC, o_orderkey LIMIT 10""",
    "set_ops": """
        SELECT c_custkey FROM customer WHERE c_acctbal > 5000
        EXCEPT SELECT o_custkey FROM orders WHERE o_orderstatus = 'F'""",
}


@pytest.mark.parametrize("name", sorted(PASS_THROUGH))
def test_sql_reaches_spark_unchanged(spark, bound, name):
    d, tables = bound
    assert_same(run_sql(spark, PASS_THROUGH[name], tables), d, PASS_THROUGH[name])


def test_trailing_semicolon_and_single_statement(spark, bound, scratch):
    _, tables = bound
    path = f"{scratch}/q.sql"
    with open(path, "w") as fh:
        fh.write("SELECT count(*) AS n FROM orders;\n")
    assert run_sql_file(spark, path, tables).first().n > 0
    with pytest.raises(Exception):
        run_sql(spark, "SELECT 1; SELECT 2", tables).collect()


def test_last_binding_wins_and_json_braces_survive(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    got = run_sql(
        spark,
        """SELECT x, get_json_object('{"k": {"v": 3}}', '$.k.v') AS v FROM t""",
        [("t", a), ("t", b)],
    ).first()
    assert (got.x, got.v) == (2, "3")
