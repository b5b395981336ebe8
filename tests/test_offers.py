"""Listings, reports and exports over the current view of the offers."""

import datetime
import glob
import os

from pyspark.sql import functions as F

from jobsift.operators import listing
from jobsift.plans import offers as jobs
from jobsift.sources import exports
from tests.conftest import table_dir

T0 = datetime.datetime(2026, 1, 20)
COLS = "id long, title string, company string, agency string, location string, url string, work_mode string, salary string, captured_at string, score int, priority int, status string, report string, status_updated_at timestamp"


def offers_df(spark):
    rows = [
        (1, "A", "Acme", None, "Laval, QC", "https://a", "hybrid", "", "2026-01-15", 7, 1, "new", "rep A", None),
        (2, 'B "quoted", with comma', None, None, "", "", "remote", "90k", "2026-01-15", 8, 2, "new", "rep B", None),
        (3, "C", "Co", None, None, None, None, None, "2026-01-15", None, None, "new", None, None),
        (4, "Développeur", "Éco", None, "Québec", "https://d", "onsite", "$45/h", "2026-01-16", 4, 1, "new", "line1\nline2", None),
        (5, "E", "Co", None, "", "", "unknown", "", "2026-01-15", 6, 1, "applied", "rep E", None),
        (6, "F", "Co", None, "", "", "unknown", "", "2026-01-15", 7, 1, "new", "rep F", None),
    ]
    return spark.createDataFrame(rows, COLS)


def test_rank_and_actionable(spark):
    view = offers_df(spark)
    ranked = [(r.position, r.id, r.action) for r in listing.rank_offers(view).collect()]
    assert ranked == [(1, 2, "Postule"), (2, 1, "Candidature légère"), (3, 6, "Candidature légère"),
                      (4, 5, "Candidature légère"), (5, 4, "Passe"), (6, 3, None)]
    got = [r.id for r in listing.actionable_on_date(view, "2026-01-15").collect()]
    assert got == [2, 1, 6]
    applied = [r.id for r in listing.filter_offers(view, status="applied", actionable=True).collect()]
    assert applied == [5]


def test_report_text(spark):
    text = {r.id: r.text for r in listing.render_reports(offers_df(spark)).collect()}
    assert text[1] == ("A - Acme\nScore: 7/10 | Priority: 1 | Action: Candidature légère | Status: new\n"
                       "Location: Laval, QC | Work mode: hybrid | Salary: not specified\nURL: https://a\n\nrep A")
    assert text[3] == ("C - Co\nScore: None/10 | Priority: None | Action: None | Status: new\n"
                       "Location: not specified | Work mode: None | Salary: not specified\n\n")


def test_csv_export_bytes(spark, scratch):
    view = offers_df(spark).withColumn("source_file", F.col("title"))
    exports.write_csv(view, scratch, single_file=True)
    (part,) = glob.glob(os.path.join(scratch, "part-*"))
    data = open(part, "rb").read().decode("utf-8")
    assert data.startswith("﻿id,title,company,agency,location,url,work_mode,salary,priority,score,status,captured_at,source_file,action\r\n")
    lines = data.split("\r\n")
    assert lines[1].startswith("1,A,Acme,,\"Laval, QC\",https://a,hybrid,,1,7,new,2026-01-15,A,Candidature légère")
    assert '"B ""quoted"", with comma"' in lines[2]
    assert lines[3] == "3,C,Co,,,,,,,,new,2026-01-15,C,"


def test_csv_export_of_empty_table_has_header(spark, scratch):
    exports.write_csv(offers_df(spark).where("id < 0").withColumn("source_file", F.col("title")), scratch, single_file=True)
    (part,) = glob.glob(os.path.join(scratch, "part-*"))
    assert open(part, "rb").read().decode("utf-8").startswith("﻿id,title")
    assert len(open(part, "rb").read().decode("utf-8").strip().split("\r\n")) == 1


def test_brief_file(spark, scratch):
    base = table_dir("sf0.001")
    blocks = jobs.export_brief(spark, base, out=scratch + "/brief").collect()
    (part,) = glob.glob(os.path.join(scratch, "brief", "part-*.txt"))
    text = open(part, encoding="utf-8").read()
    assert text == ("\n\n" + "=" * 80 + "\n\n").join(b.block for b in sorted(blocks)) + "\n"
    none = jobs.export_brief(spark, base, date="1900-01-01", out=scratch + "/none")
    assert none.count() == 0 and not os.path.exists(scratch + "/none")


def test_export_csv_job_reads_back_in_id_order(spark, scratch):
    base = table_dir("sf0.001")
    back = jobs.export_csv(spark, base, out=scratch + "/csv").collect()
    assert [r.position for r in back] == list(range(1, len(back) + 1))
    assert [r.id for r in back] == sorted(r.id for r in back)
