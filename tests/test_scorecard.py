"""Test the CSV-to-scorecard pipeline against hand-computed results. All people are fictional."""

import csv
from datetime import date
from pathlib import Path

import pytest

from dialtally import cli
from dialtally.period import DEFAULT_PERIOD, Period
from dialtally.plans import scorecard, scorecard_jobs, worksheets
from dialtally.sources.exports import read_export
from dialtally.sources.reports import read_published
from dialtally.sources.tables import SCHEMAS, Tables
from tests.building import make_df
from tests.comparing import assert_same_rows, get_executed_plan, run_query

ACCOUNT_HEADERS = "AGENT GROUP,AGENT,AGENT FIRST NAME,AGENT LAST NAME"
OUTCOME_HEADERS = "Booked / CALLS count,Declined / CALLS count"
TIMECARD_HEADERS = "Pay Type,Reg,OT1,OT2,Ttl Paid,Ttl Unpd"
EXPORTS = {
    "calls/early.csv": """Date/Time,Caller,WT/SA Bonus
2022-03-01 00:00:00,ALark,$5.00
2022-03-05 23:59:59,alark,$5.00
2022-03-06 00:00:00,alark,$5.00
2022-03-02 10:00:00,alark,$0.00
2022-03-02 11:00:00,alark,
""",
    "calls/late.csv": """\ufeffWT/SA Bonus,Notes,Caller,Date/Time\r
$5.00,"rang twice,\r\nthen ""yes"" ",,2022-03-02 12:00:00\r
$5.00,,rfinch,3/3/2022 9:00\r
$2.50,,oldfinch,3/3/2022 9:30:00\r
$0,,cwren,2022-03-04 09:00:00\r
$0.00,,dswift,2022-03-04 10:00:00\r
$5.00,,dswift,TBD\r
""",
    "dials/all.csv": f"""{ACCOUNT_HEADERS},EXTENSION,{OUTCOME_HEADERS},No Answer A.M. / CALLS count
,alark@example.test,Ada,Lark,101,5,3,192
,rfinch@example.test,Robert,Finch,102,10,6,48
,cwren@example.test,Cy,Wren,103,,n/a,30
,dswift@example.test,Dee,Swift,104,,4,36
""",
    "contacts/all.csv": f"""{ACCOUNT_HEADERS},{OUTCOME_HEADERS}
,alark@example.test,Ada,Lark,5,3
,rfinch@example.test,Robert,Finch,10,6
,cwren@example.test,Cy,Wren,,
,dswift@example.test,Dee,Swift,,4
""",
    "states/all.csv": """AGENT,DATE,On Call / AGENT STATE TIME,Ready / AGENT STATE TIME
alark@example.test,2022/03/01,03:30:00,01:00:00
alark@example.test,2022/03/09,02:39:00,
rfinch@example.test,2022/03/03,25:00:00,00:54:00
cwren@example.test,2022/03/04,,
dswift@example.test,2022/03/04,01:00:00,01:00:00
""",
    "timecard/all.csv": f"""\ufeffID: 1,"Lark, ADA",,,,
{TIMECARD_HEADERS}
Work,8.00,0.00,0.00,8.00,0.00
UNPAID/EXCUSED,2.00,0.00,0.00,2.00,0.00
Lunch,0.00,0.00,0.00,0.00,0.75
,10.00,0.00,0.00,10.00,0.75
,,,,,
ID: 9,"Quit, Early",,,,
ID: 2,"Finch Jr, Bob",,,,
{TIMECARD_HEADERS}
Work,40.00,0.00,0.00,40.00,0.00
,40.00,0.00,0.00,40.00,0.00
ID: 3,"Swift, Dee",,,,
,6.00,0.00,0.00,6.00,0.00""",
}
ADA = ("Ada L", 200, 8, 3, 1.5, 0.38, 7.15, 7, 7.25, 0.41, 10.0, 71.5)
ROBERT = ("Robert F", 64, 16, 2, 3.12, 0.12, 25.9, 25, 26.0, 0.08, 40.0, 64.75)
ROBERT_PER_LOGIN = (
    "Robert F",
    64,
    16,
    1,
    1.56,
    0.06,
    25.9,
    25,
    26.0,
    0.04,
    40.0,
    64.75,
)
CY = ("Cy W", 30, 0, 1, 3.33, None, 0.0, 0, 0.0, None, None, None)
DEE = ("Dee S", *[None] * 9, 6.0, None)
WEEK = Period(date(2022, 3, 1), date(2022, 3, 5))


@pytest.fixture
def paths(tmp_path):
    for name, text in EXPORTS.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    return {folder.name: str(folder) for folder in tmp_path.iterdir()}


@pytest.fixture
def run(spark, paths, tmp_path):
    aliases = make_df(spark, SCHEMAS["login_aliases"], [("oldfinch", "rfinch")])
    nicknames = make_df(spark, SCHEMAS["nicknames"], [("Bob", "Robert")])
    return lambda start="2022-03-01", **options: scorecard_jobs.publish_scorecard_from_exports(
        spark,
        paths,
        start,
        "2022-03-05",
        aliases,
        nicknames,
        str(tmp_path / "out"),
        **options,
    )


def test_report_is_sorted_and_rerun_overwrites_only_its_period(spark, run, tmp_path):
    def read_output(name):
        return spark.read.parquet(str(tmp_path / "out" / name))

    first_run = run().collect()
    assert [row.sets for row in first_run] == [3, 1, 1, 1, None]
    assert_same_rows(first_run, [ADA, ROBERT_PER_LOGIN, ROBERT_PER_LOGIN, CY, DEE])
    quarantined = read_output(WEEK.stamp("unreadable_calls"))
    assert_same_rows(
        quarantined.select("record_no", "call_time", "caller"), [(7, "TBD", "dswift")]
    )
    rejected = read_output(WEEK.stamp("rejected_counts")).drop("file_id")
    assert_same_rows(
        rejected, [(4, "cwren@example.test", "Declined / CALLS count", "n/a")]
    )

    other_period = run(start="2022-03-04").collect()
    run(merge_aliases=True)
    assert_same_rows(read_output(WEEK.stamp("agent_scorecard")), [ADA, ROBERT, CY, DEE])
    assert_same_rows(read_output("agent_scorecard_2022-03-04_2022-03-05"), other_period)


def test_invalid_arguments_raise_before_output_is_written(run, paths, tmp_path):
    with pytest.raises(ValueError, match="2022-02-30"):
        run(start="2022-02-30")
    del paths["dials"], paths["timecard"]
    with pytest.raises(ValueError, match="missing: dials, timecard"):
        run()
    assert not (tmp_path / "out").exists()


def test_renamed_header_requires_column_mapping(spark, tmp_path):
    (tmp_path / "calls.csv").write_text(
        "Date/Time,Setter,WT/SA Bonus\n3/3/2022 9:00,alark,$5\n"
    )
    with pytest.raises(Exception, match="calls.csv lacks Caller"):
        read_export(spark, "calls", str(tmp_path)).collect()
    mapped = read_export(spark, "calls", str(tmp_path), {"caller": "Setter"})
    assert mapped.first().caller == "alark"


def test_cli_writes_leaderboard_csv(spark, paths, tmp_path, capsys):
    (tmp_path / "aliases.csv").write_text("old_login,new_login\noldfinch,rfinch\n")
    options = {**paths, "aliases": tmp_path / "aliases.csv", "output": tmp_path / "out"}
    arguments = [f"--{name}={value}" for name, value in options.items()]
    cli.main(
        [
            "scorecard",
            "--start=2022-03-01",
            "--end=2022-03-05",
            "--merge-aliases",
            *arguments,
        ]
    )
    (csv_path,) = Path(capsys.readouterr().out.split()[-1]).glob("*.csv")
    header, *rows = csv.reader(csv_path.read_text().splitlines())
    assert header == list(scorecard_jobs.DISPLAY_HEADERS.values())
    assert [row[0] for row in rows] == ["Ada L", "Robert F", "Cy W", "Bob F", "Dee S"]
    assert rows[0] == [*map(str, ADA[:-1]), "71.5%"]


def test_cli_parses_am_pm_timestamps_and_decimal_counts(spark, paths, tmp_path, caplog):
    times = [
        "3/1/2022 12:05 AM",
        "3/5/2022 11:59 PM",
        "3/5/2022 12:00 PM",
        "3/6/2022 12:00 AM",
    ]
    lines = [
        f"{time},alark,$5.00" for time in (*times, "3/2/2022 13:00 PM", "3/2/2022 9:00")
    ]
    (tmp_path / "sheet.csv").write_text(
        "\n".join(["Date/Time,Caller,WT/SA Bonus", *lines])
    )
    (tmp_path / "dials/all.csv").write_text(
        EXPORTS["dials/all.csv"].replace(",192", ",192.0")
    )
    options = {**paths, "calls": tmp_path / "sheet.csv", "output": tmp_path / "out"}
    options |= {"time-format": "M/d/yyyy h:mm AM", "counts": "decimal", **vars(WEEK)}
    cli.main(["scorecard", *(f"--{name}={value}" for name, value in options.items())])
    report = spark.read.parquet(str(tmp_path / "out" / WEEK.stamp("agent_scorecard")))
    assert_same_rows(report.where("sets > 0"), [ADA])
    assert f"{WEEK.stamp('unreadable_calls')}: 2 set aside" in caplog.text
    assert f"{WEEK.stamp('rejected_counts')}: 1 set aside" in caplog.text


def test_cli_runs_job_for_period(spark, awkward_dir, tmp_path):
    period_args = ["--start=2024-03-25", "--end=2024-03-25"]
    cli.main(
        [
            "run",
            "agent_sets",
            f"--data={awkward_dir}",
            f"--output={tmp_path}",
            *period_args,
        ]
    )
    assert_same_rows(
        read_published(spark, str(tmp_path / "results" / "agent_sets")),
        run_query(
            "SELECT agent, count(*) FROM calls WHERE is_set AND call_day = '2024-03-25'"
            " AND login IS NOT NULL GROUP BY login, agent",
            awkward_dir,
            calls="typed_calls",
        ),
    )
    quarantined = read_published(
        spark, str(tmp_path / "unreadable_calls_2024-03-25_2024-03-25")
    )
    unparseable_sql = (
        "SELECT call_id FROM calls WHERE call_time IS NOT NULL AND call_ts IS NULL"
    )
    expected = run_query(unparseable_sql, awkward_dir, calls="typed_calls")
    assert_same_rows(quarantined.select("call_id"), expected)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            ["calling_hours", "--start=2024-03-01", "--end=2024-03-02"],
            "takes no period",
        ),
        (["agent_sets", "--start=2024-03-01"], "both --start and --end"),
        (["calling_hours"], "Path does not exist"),
    ],
)
def test_cli_reports_invalid_arguments(spark, tmp_path, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, f"--data={tmp_path}", f"--output={tmp_path}"])
    assert complaint in capsys.readouterr().err


def test_unpaired_headers_and_totals_are_reported(spark, awkward_dir, tmp_path):
    scorecard_jobs.paid_hours(spark, awkward_dir, str(tmp_path))
    unpaired = read_published(spark, str(tmp_path / "unpaired_timecard_lines"))
    assert_same_rows(
        unpaired.where("file_id IN (1, 2)"),
        [(1, -80_000, "no_header"), (1, 440_000, "no_total"), (2, 1, "no_header")],
    )


def test_logins_are_ordered_by_sets_and_then_by_name(spark, cluster_like, awkward_dir):
    rows = worksheets.logins_by_sets(spark, awkward_dir).collect()
    assert rows == sorted(rows, key=lambda row: (-row.sets, row.agent))


def test_scorecard_plan_is_native_scans_call_log_once_and_prunes_notes(
    spark, awkward_dir
):
    tables = Tables.in_folder(spark, awkward_dir)
    plan = get_executed_plan(scorecard.build_scorecard(tables, DEFAULT_PERIOD.contains))
    assert plan.count("struct<call_time:string,caller:string,bonus:string>") == 1
    assert "note#" not in plan
    for slow_operator in (
        "EvalPython",
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
    ):
        assert slow_operator not in plan
