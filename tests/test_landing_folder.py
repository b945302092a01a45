"""Reading a real landing folder: listing, classification and parsing of files on disk.

The extracts below are made up for the test."""

import os
import tempfile

from dimloom import spec as S
from dimloom.sources import landing as L

from .test_landing import A_CSV, B_CSV


def test_folder_round_trip(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    dim = os.path.join(root, "z_distch")
    for sub in ("old", "day=1"):
        os.makedirs(os.path.join(dim, sub))
    files = {
        "a.csv": A_CSV, "b.CSV": "﻿" + B_CSV, "_SUCCESS": "", "notes.txt": "do not load\n", "empty.csv": "",
        "old/c.csv": A_CSV, "day=1/d.csv": A_CSV,
    }
    for name, text in files.items():
        with open(os.path.join(dim, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    land = L.landing_from_folder(spark, root)
    listed = sorted(r.file_name for r in L.manifest(land, ["z_distch"]).collect())
    assert listed == ["a.csv", "b.CSV"]
    reasons = {r.path.rsplit("z_distch/", 1)[1]: r.reason for r in L.skipped_files(land, ["z_distch"]).collect()}
    # Spark's listing already leaves out hidden names and empty files.
    assert reasons == {"notes.txt": "not_csv", "old/c.csv": "nested", "day=1/d.csv": "nested"}
    bronze = L.parse_folder(land, S.Z_DISTCH, S.RunContext.create(), ["z_distch"])
    assert bronze.count() == 7
    assert {r.distribution_channel_cd for r in bronze.collect()} == {"10", "20", "30", None}


def test_folder_subset_reads_only_named_folders(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    for folder, text in (("z_distch", A_CSV), ("z_other", A_CSV)):
        os.makedirs(os.path.join(root, folder))
        with open(os.path.join(root, folder, "a.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    land = L.landing_from_folder(spark, root, ["z_distch"])
    assert {r.folder for r in land.collect()} == {"z_distch"}
