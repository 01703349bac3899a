"""Types found in CSV files without declared ones."""

from featurekit.plans import tabular
from featurekit.sources import files

from data_folders import data_dir


def test_types_missing_words_and_exact_text(spark, scratch):
    lines = ["whole,big,decimal,late,none,text,quoted",
             '1,9223372036854775807,1.5,1,,NA,"a, ""b"""',
             'NA,9223372036854775808,-2e3,2,NaN, Ünï ,"two\r\nlines"',
             '"-3",+1,Infinity,x,"NA",na,""']
    with open(f"{scratch}/t.csv", "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(lines) + "\n")
    table = files.read_csv_inferred(spark, f"{scratch}/t.csv", line_breaks=True)
    assert dict(table.dtypes) == {"whole": "bigint", "big": "double", "decimal": "double", "late": "string",
                                  "none": "double", "text": "string", "quoted": "string"}
    rows = table.collect()
    assert [r.whole for r in rows] == [1, None, -3] and [r.late for r in rows] == ["1", "2", "x"]
    assert [r.text for r in rows] == [None, " Ünï ", "na"] and [r.none for r in rows] == [None] * 3
    assert [r.quoted for r in rows] == ['a, "b"', "two\r\nlines", None]
    assert rows[1].decimal == -2000 and rows[2].decimal == float("inf")


def test_a_table_comes_back_with_its_types(spark, scratch):
    source = spark.read.parquet(f"{data_dir('sf0.01')}/passenger_train.parquet")
    source.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/files")
    found = {r.column_name: r for r in tabular.load_untyped_files(
        spark, {"people": f"{scratch}/files"}, f"{scratch}/tables").collect()}
    rows = source.toPandas()
    assert sorted(found) == sorted(source.columns)
    for column, kind in source.dtypes:
        row, values = found[column], rows[column].dropna()
        if kind != "string":
            assert row.data_type == ("double" if kind == "double" else "bigint")
            assert abs(row["mean"] - values.mean()) < 1e-9 * max(1, abs(values.mean()))
        elif column in ("Name", "Sex", "Embarked", "Cabin"):
            assert row.data_type == "string" and row["mean"] is None
        assert (row.missing, row.distinct_values) == (len(rows) - len(values), values.nunique())
