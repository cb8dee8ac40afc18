"""The CSV reader: defaults, option overlay, parse modes and input errors."""

from __future__ import annotations

import os

import pytest

from blotter.errors import InputNotFoundError, NoSchemaError
from blotter.sources.csv import merge_options, read_csv


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_merge_options_caller_wins_case_insensitively():
    merged = merge_options({"header": "true", "inferSchema": "true"}, {"inferschema": False, "sep": ";"})
    assert merged == {"header": "true", "inferschema": "false", "sep": ";"}


def test_defaults_header_and_inferred_types(spark, workdir):
    path = _write(workdir, "a.csv", "k,a,m\n010304468,01,0344\n2,02,0416\n")
    df = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "int", "int"]
    assert df.count() == 2


def test_code_lists_stay_text(spark, workdir):
    path = _write(workdir, "a.csv", 'k,m\n1,"001,002"\n2,"003,004"\n')
    rows = read_csv(spark, path).collect()
    assert [r.m for r in rows] == ["001,002", "003,004"]


def test_inference_off_keeps_leading_zeros(spark, workdir):
    path = _write(workdir, "a.csv", "k,m\n0153,0344\n")
    row = read_csv(spark, path, options={"inferSchema": False}).first()
    assert (row.k, row.m) == ("0153", "0344")


def test_declared_schema_skips_inference(spark, workdir):
    path = _write(workdir, "a.csv", "k,m\n0153,0344\n")
    df = read_csv(spark, path, schema="k string, m int")
    assert df.first() == ("0153", 344)


def test_missing_path_raises_before_any_job(spark, workdir):
    with pytest.raises(InputNotFoundError):
        read_csv(spark, os.path.join(workdir, "absent"))


def test_empty_directory_has_no_schema(spark, workdir):
    empty = os.path.join(workdir, "empty")
    os.makedirs(empty)
    with pytest.raises(NoSchemaError):
        read_csv(spark, empty)


def test_dropmalformed_count_matches_rows_even_when_pruned(spark, workdir):
    path = _write(workdir, "r.csv", "a,b,c\n1,x,y\n2,x\n3,x,y,z\n")
    df = read_csv(spark, path, options={"mode": "DROPMALFORMED"})
    assert df.select("a").count() == 1
    assert len(df.select("a").collect()) == 1


def test_failfast_fails_even_when_one_column_is_kept(spark, workdir):
    path = _write(workdir, "r.csv", "a,b,c\n1,x,y\n3,x,y,z\n")
    with pytest.raises(Exception):
        read_csv(spark, path, options={"mode": "FAILFAST"}).select("a").collect()


def test_permissive_pads_and_cuts(spark, workdir):
    path = _write(workdir, "r.csv", "a,b,c\n1,x,y\n2,x\n3,x,y,z\n")
    rows = sorted(read_csv(spark, path).collect())
    assert rows == [(1, "x", "y"), (2, "x", None), (3, "x", "y")]


def test_duplicate_header_names_get_positions(spark, workdir):
    path = _write(workdir, "d.csv", "a,A,b\n1,2,3\n")
    assert read_csv(spark, path).columns == ["a0", "A1", "b"]


def test_rfc4180_quotes_with_escape_option(spark, workdir):
    path = _write(workdir, "q.csv", 'a,b\n1,"say ""hi"", ok"\n2,"x\ny"\n')
    rows = sorted(read_csv(spark, path, options={"escape": '"', "multiLine": True}).collect())
    assert rows == [(1, 'say "hi", ok'), (2, "x\ny")]


def test_partition_directories_become_columns(spark, workdir):
    os.makedirs(os.path.join(workdir, "area_code=7"))
    _write(os.path.join(workdir, "area_code=7"), "a.csv", "DR_NO,AREA\n1,West\n")
    df = read_csv(spark, workdir)
    assert df.columns == ["DR_NO", "AREA", "area_code"]
    assert df.first() == (1, "West", 7)


def test_reordered_header_is_matched_by_position_unless_checked(spark, workdir):
    src = os.path.join(workdir, "in")
    os.makedirs(src)
    _write(src, "a.csv", "a,b\nA1,B1\nA3,B3\n")
    _write(src, "b.csv", "b,a\nB2,A2\n")
    rows = sorted(tuple(r) for r in read_csv(spark, src).collect())
    assert ("B2", "A2") in rows
    with pytest.raises(Exception):
        read_csv(spark, src, options={"enforceSchema": False}).collect()


def test_header_only_file_gives_string_columns(spark, workdir):
    path = _write(workdir, "h.csv", "DR_NO,AREA,Mocodes\n")
    df = read_csv(spark, path)
    assert df.count() == 0 and [t for _, t in df.dtypes] == ["string"] * 3


def test_latin1_text_round_trips(spark, workdir):
    path = os.path.join(workdir, "l.csv")
    with open(path, "w", encoding="iso-8859-1") as fh:
        fh.write("DR_NO,location\n1,7500 W  ÉLAN    ST\n2,9100 PEÑASCO PL\n")
    rows = sorted(tuple(r) for r in read_csv(spark, path, options={"encoding": "ISO-8859-1"}).collect())
    assert rows == [(1, "7500 W  ÉLAN    ST"), (2, "9100 PEÑASCO PL")]


def test_many_files_are_listed_in_few_tasks(spark, workdir):
    spark.range(40).selectExpr("id AS k", "id % 7 AS a").repartition(40, "k").write.option("header", "true").option("maxRecordsPerFile", 1).csv(f"{workdir}/many")
    spark.sparkContext.setJobGroup("many-files", "reading many files")
    try:
        assert read_csv(spark, f"{workdir}/many").count() == 40
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("many-files") for s in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= spark.sparkContext.defaultParallelism
