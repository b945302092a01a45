"""Landing area: file choice, delimiter vote, record splitting and folder parsing.

The landing files below are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimloom import spec as S
from dimloom.functions.names import NameCollisionError
from dimloom.plans import silver as PS
from dimloom.plans.steps import union_strict_material
from dimloom.sources import landing as L
from dimloom.sources.tables import with_row_id

A_CSV = (
    "distribution channel cd,Distribution-Channel Desc,distribution_channel_type\n"
    "10, Retail ,B2C\n20,Wholesale,B2B\n30,   ,B2B\n,Orphan,B2C\n"
)
B_CSV = (
    "distribution_channel_type;distribution channel cd;Distribution-Channel Desc\r\n"
    "B2B;20;Wholesale resent\r\nB2B;30;Export\r\nB2C;;Second orphan"
)
ROOT = "/landing/dim"


def landing(spark, files):
    rows = [
        (i, path, path.split("/")[3], path.split("/")[-1], len(content.encode("utf-8")),
         dt.datetime(2026, 10, 1, 23, 0, tzinfo=dt.timezone.utc), content)
        for i, (path, content) in enumerate(files)
    ]
    return spark.createDataFrame(
        rows, "file_id bigint, path string, folder string, file_name string, size_bytes bigint, "
              "modified_at timestamp, content string")


@pytest.fixture(scope="module")
def distch_landing(spark):
    return landing(spark, [
        (f"{ROOT}/z_distch/a.csv", A_CSV),
        (f"{ROOT}/z_distch/b.CSV", "﻿" + B_CSV),
        (f"{ROOT}/z_distch/_SUCCESS", ""),
        (f"{ROOT}/z_distch/notes.txt", "not data, do not load\n"),
        (f"{ROOT}/z_distch/empty.csv", ""),
        (f"{ROOT}/z_distch/old/c.csv", A_CSV),
        (f"{ROOT}/z_distch/day=1/d.csv", A_CSV),
        (f"{ROOT}/z_distch/_hidden.csv", A_CSV),
        (f"{ROOT}/z_other/x.csv", A_CSV),
    ])


def test_manifest_and_skipped_partition_the_landing_area(distch_landing):
    listed = {r.path for r in L.manifest(distch_landing, ["z_distch"]).collect()}
    assert listed == {f"{ROOT}/z_distch/a.csv", f"{ROOT}/z_distch/b.CSV"}
    reasons = {r.path.split("/", 3)[3]: r.reason for r in L.skipped_files(distch_landing, ["z_distch"]).collect()}
    assert reasons == {
        "z_distch/_SUCCESS": "not_csv", "z_distch/notes.txt": "not_csv", "z_distch/empty.csv": "zero_bytes",
        "z_distch/old/c.csv": "nested", "z_distch/day=1/d.csv": "nested", "z_distch/_hidden.csv": "hidden_name",
        "z_other/x.csv": "unconfigured_folder",
    }
    assert len(listed) + len(reasons) == distch_landing.count()


@pytest.mark.parametrize("sample,expected", [
    ("a;b\n1;2", ";"), ("a,b\n1,2", ","), ("a|b\n1|2", "|"), ("a\tb\n1\t2", "\t"), ("id\n7", ","),
    ("a;b,c", ","), ("a\tb;c", ";"), ("id;price;tax\n1;1,5;0,2", ";"), ("id;tags\n1;a,b,c,d", ","),
])
def test_delimiter_vote(spark, sample, expected):
    df = spark.createDataFrame([(sample,)], "content string")
    assert L.with_delimiter(df).collect()[0]["delimiter"] == expected


def test_delimiter_vote_counts_bytes_not_characters(spark):
    # 4,095 bytes of two-byte letters, then commas: only what lies in the first 4,096 bytes counts.
    text = "ä" * 2047 + ";" + "," * 10
    row = L.with_delimiter(spark.createDataFrame([(text,)], "content string")).collect()[0]
    assert (row["semicolon_count"], row["comma_count"], row["delimiter"]) == (1, 1, ",")
    longer = text + ";" * 50
    assert L.with_delimiter(spark.createDataFrame([(longer,)], "content string")).collect()[0]["delimiter"] == ","


def test_records_honour_quotes_and_line_ends(spark):
    text = 'h1,h2\r\na,"b\r\nc"\r\n\r\n"x ""q"" y",2\nlast,1'
    recs = spark.createDataFrame([(text,)], "t string").select(L.split_records(F.col("t"), F.lit(","))).collect()[0][0]
    assert [r for r in recs if r] == ["h1,h2", 'a,"b\r\nc"', '"x ""q"" y",2', "last,1"]


def test_fields_are_unquoted_nulls_for_empty_and_spaces_kept(spark):
    df = spark.createDataFrame([('a,"b ""x"" c",, d ', ",")], "r string, d string")
    parsed = df.select(L.parse_fields(F.col("r"), F.col("d"), 4).alias("s")).select("s.*").collect()[0]
    assert tuple(parsed) == ("a", 'b "x" c', None, " d ")


def test_parse_folder_matches_columns_by_name(spark, distch_landing):
    run = S.RunContext.create(run_id="run-test")
    bronze = L.parse_folder(distch_landing, S.Z_DISTCH, run, ["z_distch"])
    assert bronze.columns[:3] == ["distribution_channel_cd", "distribution_channel_desc", "distribution_channel_type"]
    rows = {(r[0], r[1], r[2], r["_delimiter_used"]) for r in bronze.collect()}
    assert ("20", "Wholesale resent", "B2B", ";") in rows
    assert ("10", " Retail ", "B2C", ",") in rows
    assert (None, "Second orphan", "B2C", ";") in rows
    assert bronze.count() == 7
    assert bronze.filter(F.col("_pipeline_run_id") != "run-test").count() == 0


def test_two_file_dimension_outcome(spark, distch_landing):
    run = S.RunContext.create(run_id="run-test")
    bronze = with_row_id(L.parse_folder(distch_landing, S.Z_DISTCH, run, ["z_distch"]))
    c = PS.classify(bronze, S.Z_DISTCH)
    kept = {(r[0], r[1]) for r in c.survivors().collect()}
    assert kept == {("10", "Retail"), ("20", "Wholesale"), ("30", "Export")}
    assert c.invalid.count() == 3
    assert [(r[0], r[1]) for r in c.duplicates().collect()] == [("20", "Wholesale resent")]


def test_header_collision_fails(spark):
    land = landing(spark, [(f"{ROOT}/z_distch/a.csv", "a b,a-b\n1,2\n")])
    with pytest.raises(NameCollisionError):
        L.parse_folder(land, S.Z_DISTCH, S.RunContext.create(), ["z_distch"])


def test_empty_folder_gives_declared_columns_and_missing_folder_fails(spark, distch_landing):
    land = landing(spark, [(f"{ROOT}/z_salesorg/readme.txt", "no extract today\n")])
    empty = L.parse_folder(land, S.Z_SALESORG, S.RunContext.create(), ["z_salesorg"])
    assert empty.columns == ["sales_org_cd", "sales_org_desc"] + list(S.LINEAGE_COLUMNS)
    assert empty.count() == 0
    with pytest.raises(FileNotFoundError):
        L.parse_folder(distch_landing, S.Z_SALESORG, S.RunContext.create(), ["z_salesorg"])


def test_multiline_quoted_record_is_one_row(spark):
    text = 'Material ID,Material Desc\n1,"two\nlines"\n2,plain\n'
    land = landing(spark, [(f"{ROOT}/z_material/m.csv", text)])
    bronze = L.parse_folder(land, S.Z_MATERIAL, S.RunContext.create(), ["z_material"])
    got = sorted((r["material_id"], r["material_desc"]) for r in bronze.collect())
    assert got == [("1", "two\nlines"), ("2", "plain")]


def test_explicit_delimiter_overrides_the_vote(spark):
    text = "Material ID;Material Desc\n1;a,b,c,d\n2;e,f,g,h\n"
    land = landing(spark, [(f"{ROOT}/z_material/m.csv", text)])
    voted = L.parse_folder(land, S.Z_MATERIAL, S.RunContext.create(), ["z_material"], strict=False)
    assert voted.first()["_delimiter_used"] == ","
    pinned = S.TableSpec(name="z_material", folder="z_material", columns=S.Z_MATERIAL.columns,
                         keys=S.Z_MATERIAL.keys, required=S.Z_MATERIAL.required, delimiter=";")
    rows = sorted((r.material_id, r.material_desc, r._delimiter_used)
                  for r in L.parse_folder(land, pinned, S.RunContext.create(), ["z_material"]).collect())
    assert rows == [("1", "a,b,c,d", ";"), ("2", "e,f,g,h", ";")]


def test_inch_marks_and_unclosed_quotes_stay_in_their_record(spark, tmp_path):
    """The text is made up for the test; Spark's own CSV reader gives the same rows for the inch marks."""
    lines = ['id;name', '1;5" pipe', '2;6" pipe', '3;"a ""b"" c"', '4;plain']
    text = "\n".join(lines) + "\n"
    split = lambda t: spark.createDataFrame([(t,)], "t string").select(L.split_records(F.col("t"), F.lit(";"))).first()[0]
    assert [r for r in split(text) if r] == lines
    (tmp_path / "x.csv").write_text(text)
    assert spark.read.csv(str(tmp_path / "x.csv"), sep=";", header=True, escape='"').count() == 4
    assert [r for r in split('id;name\n1;"open\n2;b\n') if r] == ["id;name", '1;"open', "2;b"]
    assert [r for r in split('id;name\n1;"two\nlines"\n2;b') if r] == ["id;name", '1;"two\nlines"', "2;b"]


def test_material_union_reads_each_file_once(spark, tmp_path, capsys):
    orders = ["Material ID,Material Type", "Material Type;Material ID", "Material ID|Material Type"]
    files = [(f"{ROOT}/z_material/{i}.csv", f"{head}\n{i}{head[13] if i == 1 else head[11]}{i}\n") for i, head in enumerate(orders)]
    # Two files with the same header line, whose records tell the delimiter.
    files += [(f"{ROOT}/z_material/{i}.csv", f"Material ID\n{i}{d}\n") for i, d in ((3, ","), (4, ";"))]
    landing(spark, files[:3]).write.parquet(f"{tmp_path}/a/landing_files.parquet")
    landing(spark, files).write.parquet(f"{tmp_path}/b/landing_files.parquet")
    same_names = union_strict_material(spark, f"{tmp_path}/a")
    assert sorted((r.material_id, r.material_type) for r in same_names.collect()) == [("0", "0"), ("1", "1"), ("2", "2")]
    capsys.readouterr()
    same_names.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    rows = union_strict_material(spark, f"{tmp_path}/b").select("material_id", "_delimiter_used").collect()
    assert sorted(map(tuple, rows)) == [("0", ","), ("1", ";"), ("2", "|"), ("3", ","), ("4", ";")]
