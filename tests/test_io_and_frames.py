"""CSV input and output and the small table operations, on files and rows made in the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tillwise.operators import frames as T
from tillwise.operators.splits import stratified_kfold
from tillwise.sources.csv import read_csv, read_csv_typed, write_csv


def test_read_csv_null_words_quotes_and_float_ids(spark, tmp_path):
    path = tmp_path / "lines.csv"
    # Invented rows: quoted commas and quotes, NA, an id written as a float, a name with a space.
    path.write_text(
        'Invoice,Description,Quantity,Price,Customer ID\n'
        '536365,"HEART, RED",6,2.55,17850.0\n'
        '536366,"say ""hi""",NA,3,\n'
        'C536367,NA,-2,NaN,13047.0\n'
    )
    df = read_csv(spark, f"file://{path}", id_columns=["Customer ID"])
    assert dict(df.dtypes) == {"Invoice": "string", "Description": "string", "Quantity": "bigint", "Price": "double", "Customer ID": "bigint"}
    rows = df.orderBy("Invoice").collect()
    assert rows[0]["Description"] == "HEART, RED" and rows[0]["Customer ID"] == 17850
    assert rows[1]["Description"] == 'say "hi"' and rows[1]["Quantity"] is None and rows[1]["Customer ID"] is None
    assert rows[2]["Description"] is None and rows[2]["Price"] is None and rows[2]["Quantity"] == -2


def test_typed_csv_and_round_trip(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text("survived,sex,age\n1,female,38\n0,male,\n")
    df = read_csv_typed(spark, f"file://{path}", ["survived", "sex", "age"], numeric=["age"])
    assert df.dtypes == [("survived", "string"), ("sex", "string"), ("age", "double")]
    out = f"file://{tmp_path}/out"
    write_csv(df, out)
    back = spark.read.option("header", True).schema("survived string, sex string, age double").csv(out)
    assert sorted(back.collect()) == sorted(df.collect())


def test_small_frame_operations(spark):
    df = spark.createDataFrame([(3, "b", 1, None), (1, "a", 0, 0.5), (2, None, 2, 0.2), (4, "a", 1, 0.9)], "id int, c string, y int, s double")
    assert T.drop_columns(df, ["c", "s"]).columns == ["id", "y"]
    features, labels = T.split_label(df, "y", ["id"])
    assert "y" not in features.columns and labels.columns == ["id", "y"]
    assert sorted(r["id"] for r in T.split_by_label(df, "y").collect()) == [1, 3, 4]
    assert [r["id"] for r in T.preview(df, [F.col("id")], 2).collect()] == [1, 2]
    assert [r["id"] for r in T.preview(df, [F.col("id")], -1).collect()] == [1, 2, 3]
    assert T.preview(df, [F.col("id")], -9).count() == 0
    many = spark.range(1000).select((F.col("id") % 10).alias("id"))
    assert [r["id"] for r in T.preview(many, [F.desc("id")], -150).collect()] == sorted([*range(2, 10)] * 100 + [1] * 50, reverse=True)
    assert [r["c"] for r in T.distinct_values(df, "c", order="id").collect()] == ["a", "b"]
    combined = T.combine_first(df, ["s", "y"], "first").orderBy("id").collect()
    assert [r["first"] for r in combined] == [0.5, 0.2, 1.0, 0.9]
    scores = spark.createDataFrame([(1, 0.3)], "id int, score double")
    attached = {r["id"]: r["score"] for r in T.attach_scores(df, scores, "id").collect()}
    assert attached == {1: 0.3, 2: None, 3: None, 4: None}


def test_stratified_folds_balance_each_class(spark):
    rows = [(i, 1 if i % 3 else 0) for i in range(301)]
    df = spark.createDataFrame(rows, "id bigint, y int").repartition(5)
    got = stratified_kfold(df, "id", "y", 3, seed=7).collect()
    assert sorted(r["id"] for r in got) == list(range(301))
    for label in (0, 1):
        sizes = Counter(r["fold"] for r in got if r["y"] == label)
        assert max(sizes.values()) - min(sizes.values()) <= 1
