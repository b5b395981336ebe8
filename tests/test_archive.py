"""Archived names against a replay of the moves, one after another."""

import datetime
import os
import random

import pytest

from jobsift.operators import archive
from jobsift.sources import archive as sink
from jobsift.sources import tables


def replay(files):
    """``files``: (key, name, folder) in the order of the moves."""
    taken, names = set(), {}
    for key, name, folder in files:
        free, k = name, 0
        while (folder, free) in taken:
            k += 1
            free = f"{name[:-4]}_{k}.txt"
        taken.add((folder, free))
        names[key] = free
    return names


@pytest.mark.parametrize("block", [2, 1 << 16])
def test_names_equal_a_replay(spark, monkeypatch, block):
    monkeypatch.setattr(archive, "BLOCK", block)
    rng = random.Random(3)
    files = []
    for family in range(60):
        stems = [f"ODE_{family}"]
        for _ in range(rng.randrange(7)):
            stems.append(f"{rng.choice(stems)}_{rng.choice([0, 1, 1, 2, 2, 3, 4, 5, '01'])}")
        files += [(rng.choice(stems[: rng.randrange(1, len(stems) + 1)]) + ".txt", rng.choice("ab")) for _ in range(rng.randrange(1, 25))]
    rng.shuffle(files)
    files = [(i, name, folder) for i, (name, folder) in enumerate(files)]
    df = spark.createDataFrame(files, "file_id long, source_file string, folder string")
    got = {r.file_id: r.archived_name for r in archive.archive_names(df, "file_id").collect()}
    assert got == replay(files)


def test_one_name_held_by_most_files(spark, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK", 64)
    rng = random.Random(5)
    names = ["ODE_x.txt"] * 900 + [f"ODE_x_{k}.txt" for k in rng.sample(range(1, 950), 60) for _ in range(rng.randrange(1, 4))]
    rng.shuffle(names)
    files = [(i, name, "a") for i, name in enumerate(names)]
    df = spark.createDataFrame(files, "file_id long, source_file string, folder string").repartition(7)
    assert {r.file_id: r.archived_name for r in archive.archive_names(df, "file_id").collect()} == replay(files)


def captures(spark, rows):
    return spark.createDataFrame([(i, path, datetime.datetime(2026, 1, day), len(body), body) for i, path, day, body in rows], tables.CAPTURE_FILES)


def test_later_runs_add_only_new_files(spark, scratch):
    # Made-up captures: one isn't valid UTF-8, one has a stored name.
    first = [(1, "inbox/ODE_a.txt", 2, b"one"), (2, "inbox/ODE_a.txt", 1, b"two"), (3, "inbox/ODE_b.txt", 1, b"\xff"), (4, "inbox/ODE_known.txt", 1, b""),
             (5, "inbox/archive/ODE_a.txt", 1, b"elsewhere"), (6, "inbox/notes.txt", 1, b"no capture")]
    stored = spark.createDataFrame([(1, "ODE_known.txt")], "id long, source_file string")
    target = f"{scratch}/archive"
    assert sink.archive_files(captures(spark, first), stored, target).count() == 4
    more = first + [(7, "inbox/ODE_a.txt", 1, b"three"), (8, "inbox/ODE_a_1.txt", 1, b"four")]
    for _ in range(2):
        ledger = sink.archive_files(captures(spark, more), stored, target)
        names = {r.file_id: f"{r.folder}/{r.archived_name}" for r in ledger.collect()}
        assert ledger.count() == 6
        assert names == {1: "ODE_processed/ODE_a_1.txt", 2: "ODE_processed/ODE_a.txt", 3: "ODE_errors/ODE_b.txt", 4: "ODE_errors/ODE_known.txt",
                         7: "ODE_processed/ODE_a_2.txt", 8: "ODE_processed/ODE_a_1_1.txt"}
    bodies = {i: body for i, _, _, body in more}
    for i, name in names.items():
        with open(f"{target}/{name}", "rb") as file:
            assert file.read() == bodies[i]
    assert sum(len(files) for folder, _, files in os.walk(target) if "ODE_" in folder) == 6
