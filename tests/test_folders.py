"""A watched folder and the dated offers table, both filled step by step."""

import hashlib
import os
import re

from pyspark.sql import functions as F

from jobsift.sources import dated_offers
from jobsift.sources.tables import STORED_OFFERS, Tables
from jobsift.streaming import folder_stream
from tests.conftest import table_dir
from tests.helpers import bag, rows_of


def expected(folder):
    found = []
    for name in os.listdir(folder):
        if re.fullmatch(r"(?s)ODE_.*\.txt", name) and os.path.isfile(f"{folder}/{name}"):
            data = open(f"{folder}/{name}", "rb").read()
            found.append((name, len(data), hashlib.sha256(data).hexdigest(), data))
    return sorted(found)


def test_folder_is_loaded_step_by_step(spark, scratch):
    folder, out = scratch + "/saved pages", scratch + "/out"
    os.makedirs(folder + "/ODE_folder.txt")

    def save(name, data):
        with open(f"{folder}/{name}", "wb") as file:
            file.write(data)

    def load():
        return sorted((r[0], r[1], r[2], bytes(r[3])) for r in rows_of(folder_stream.load_folder(spark, folder, out)))

    assert load() == []
    for name, data in [("ODE_a.txt", b"one"), ("ODE_100%25 é +.txt", b"\xff\xfe"), ("ODE_empty.txt", b""), ("ode_a.txt", b"x"), ("ODE_b.TXT", b"x")]:
        save(name, data)
    assert load() == expected(folder) and len(load()) == 3
    save("ODE_a.txt", b"two")  # replaced by as many bytes
    save("ODE_c.txt", b"two")
    folder_stream.log_new_versions(spark, folder, out)  # stopped before the files were read
    assert load() == expected(folder)
    batches = sorted(os.listdir(out + "/files"))
    assert load() == expected(folder) and sorted(os.listdir(out + "/files")) == batches


def plain(df):
    return bag(rows_of(df.select(*STORED_OFFERS.fieldNames())))


def test_dated_offers_keep_every_row_through_batches_and_compaction(spark, scratch):
    odd = F.element_at(F.array(*[F.lit(v) for v in (None, "", "2026-13-45", "a/b=c %20", "A/B=c %20", "2026-01-05", "2026-01-05 ", "2026-01-05\n")]), (F.col("id") % 8 + 1).cast("int"))
    offers = Tables(spark, table_dir("sf0.001")).stored_offers.withColumn("captured_at", F.when(F.col("id") % 3 == 0, odd).otherwise(F.col("captured_at")))
    assert plain(dated_offers.read_offers(spark, scratch)) == []
    parts = [offers.where(F.floor(F.col("id") / 8) % 3 == p) for p in range(3)]
    for part in (parts[0], parts[1], parts[0]):
        dated_offers.append_offers(part, scratch)
    assert dated_offers.compact_offers(spark, scratch) > 0
    dated_offers.append_offers(parts[2], scratch)
    dated_offers.append_offers(parts[1], scratch)
    assert plain(dated_offers.read_offers(spark, scratch)) == plain(offers)
    assert dated_offers.compact_offers(spark, scratch) > 0
    assert dated_offers.compact_offers(spark, scratch) == 0
    assert plain(dated_offers.read_offers(spark, scratch)) == plain(offers)
    for value in ("2026-01-05", "", "a/b=c %20", "2026-01-05 "):
        day = dated_offers.read_offers(spark, scratch, value)
        assert plain(day) == plain(offers.where(F.col("captured_at") == value))
        assert len({path.split("/day=")[1].split("/")[0] for path in day.inputFiles()}) == 1
