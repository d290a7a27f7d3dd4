"""Edge-case rows for every rule. All data, including the corrupted text, is synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import append_parquet_file

at = datetime.fromisoformat

EDGE_CASE_TIMES = [
    "2024-03-10 02:30:00",
    "3/10/2024 3:10",
    "02/12/2024 00:00:00",
    "2/11/2024 23:59:59",
    "3/24/2024 23:59:59",
    "2024-03-25 00:00:00",
    "2/29/2024 7:05",
    "2/29/2023 7:05",
    "2024-3-1 10:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01 10:00:00\n",
    " 3/1/2024 10:00",
    "3/1/24 10:00",
    "0000-03-01 10:00:00",
    "3/1/1024 10:07",
    "9999-12-31 23:59:59",
    "",
    None,
]
EDGE_CASE_BONUSES = [
    "$0",
    "$0.00 ",
    "",
    None,
    "-$5.00",
    "$1,000.00",
    "$1000.00",
    "$5.00\n",
    "$0.00",
]

CALL_LOG = [
    *(
        (call_id, call_time, "Edge", "$5.00", 1, "web", None, at("2024-03-26 08:00"))
        for call_id, call_time in enumerate(EDGE_CASE_TIMES, 100)
    ),
    *(
        (
            call_id,
            "3/5/2024 9:00",
            "ÉDGE",
            bonus,
            2,
            " Web ",
            "",
            at("2024-03-05 09:05"),
        )
        for call_id, bonus in enumerate(EDGE_CASE_BONUSES, 200)
    ),
    # Updates that change the agent and day, set nulls, cross the period end, or switch aliases.
    (1, "3/4/2024 9:00", "edge", "$5.00", 3, "", "first", at("2024-03-04 09:05")),
    (1, "3/12/2024 9:00", "twin", "$5.00", 3, None, None, at("2024-03-25 00:00")),
    (1, "3/12/2024 9:00", "twin", "$5.00", 3, None, None, at("2024-03-25 00:00")),
    (2, "3/4/2024 9:00", "gone", "$5.00", 3, "web", "x", at("2024-03-04 09:05")),
    (2, None, None, None, None, None, None, at("2024-03-28 09:05")),
    (
        3,
        "3/4/2024 9:00",
        "old-a",
        "$5.00",
        4,
        "web",
        None,
        at("2024-03-24 23:59:59.999999"),
    ),
    (3, "3/4/2024 9:00", "old-b", "$5.00", 4, "web", None, at("2024-03-27 09:00")),
    # At and just past two thresholds: a week since the lead's previous set, and logged a day late.
    (4, "3/11/2024 9:00:00", None, None, 4, "web", None, at("2024-03-12 09:00")),
    (
        5,
        "3/18/2024 9:00:01",
        " edge",
        None,
        4,
        "web",
        None,
        at("2024-03-19 09:00:01.000001"),
    ),
    # Session gaps of exactly 30 minutes and one second longer, across a week boundary.
    (
        6,
        "3/17/2024 23:20:00",
        "owl",
        "$0.00",
        5,
        "web",
        'a,"b"\r\nc',
        at("2024-03-17 23:30"),
    ),
    (
        7,
        "3/18/2024 0:20:00",
        "owl",
        "$0.00",
        5,
        "web",
        "☎ " * 9000,
        at("2024-03-18 00:30"),
    ),
    (8, "3/17/2024 23:50:00", "owl", "$0.00", 5, "web", None, at("2024-03-30 00:30")),
    (9, "3/18/2024 0:50:01", "owl", "$0.00", 5, "web", None, at("2024-03-18 01:00")),
    (10, "3/6/2024 9:00", "idle", "$2.50", None, "web", None, at("2024-03-06 09:01")),
    (11, "3/6/2024 9:00", "", "$2.50", 6, "web", None, at("2024-03-06 09:01")),
    (-12, "3/6/2024 9:00", "upper", "$2.50", -6, "web", None, at("2024-03-06 09:01")),
]

ACCOUNTS = [
    ("edge@a.test", "Zed", "Edda", "Gee", 5, 3),
    ("edge@b.test", "Émile", "Edda", "Gee", 0, None),
    ("twin@a.test", "(none)", "Edda", "Grey", 8, 8),
    ("twin@a.test", "(none)", "Edda", "Grey", 8, 8),
    ("idle", None, "Ila mae", "du Tarn", None, None),
    ("Upper@a.test", "(all)", None, "Case", 1, 1),
    ("@a.test", "Zed", " edda ", "GEE", 2, 2),
    ("édge@a@b", "Zed", "Émile", "Å", 3, 0),
    (None, "Zed", "No", "Mail", 4, 4),
    ("gone@a.test", "Refunds", "Neg", "Ative", -900, 12_345_678_901),
]


def _agent_state_row(
    email, day, on_call, ready, logged_in="8:00:00", team="Zed", exported="2024-03-20"
):
    durations = ("0:00:00", logged_in, None, on_call, ready, "0:0:0")
    return (email, team, "Edda", "Gee", day, *durations, at(exported))


AGENT_STATES = [
    _agent_state_row("edge@a.test", "2024/03/04", "7:00:00", "0:59:00"),
    _agent_state_row("edge@a.test", "2024/03/04", "7:00:00", "0:59:00"),
    _agent_state_row(
        "edge@a.test", "2024/03/04", "1:00:00", None, team=None, exported="2024-03-27"
    ),
    _agent_state_row("edge@a.test", "2024/03/05", "7:00:00", "0:58:59", team=None),
    _agent_state_row(
        "edge@a.test", "2024/03/06", "25:61:61", "1:00", logged_in="24:00:01"
    ),
    _agent_state_row(
        "edge@a.test", "2024/03/10", "999999:0:0", "0:0:0", logged_in=None
    ),
    _agent_state_row("edge@a.test", "2024/3/7", "1:00:00", "1:00:00"),
    _agent_state_row("edge@a.test", "2024/02/30", "1:00:00", "1:00:00"),
    _agent_state_row("edge@a.test", "1024/03/01", "1:00:00", "1:00:00"),
    _agent_state_row("edge@a.test", None, "1:00:00", "1:00:00"),
    _agent_state_row("edge@b.test", "2024/02/29", "0:07:30", "0:22:30"),
    _agent_state_row("twin@a.test", "2024/03/12", "0:00:00", "-1:00:00"),
    _agent_state_row("idle", "2024/03/06", " 1:00:00", "1234567:0:0"),
    _agent_state_row("@a.test", "2024/03/06", "7:54:00", ""),
    _agent_state_row("édge@a@b", "2024/03/05", "7:08:24", "1:00:00\n"),
    _agent_state_row(None, "2024/03/06", "1:00:00", "1:00:00"),
]

TIMECARD = [
    (None, "1", "1", "1", "99", "1"),
    ("Batch id: manual", None, None, None, None, None),
    ("ID: 1", "Gee, EDDA", None, None, None, None),
    ("Work", "8", "x", "0", " 8.5 ", "0"),
    (None, "8", "0", "0", "8.504", "0"),
    ("Emp ID: 2 ID: 3 ", "du Tarn,Ila MAE ,Jr", None, None, "1e1", None),
    ("Work", "1", None, "0", "-.25", "0"),
    ("ID:", "Nocomma", None, None, None, None),
    (None, "0", "0", "0", "0", "0"),
    ("ID: 4", None, None, None, None, None),
    (None, "0", "0", "0", "5.", "0"),
    ("ID: 5", "Gaunt, eddie", None, None, None, None),
    (None, "0", "0", "0", "0.00", "0"),
    ("ID: 6", "Gee, Eda", None, None, None, None),
    *(
        (None, "0", "0", "0", text, "0")
        for text in ("NaN", "1,040.00", "1e999", "8d", "Infinity")
    ),
    ("ID: 1", "Å, émila", None, None, None, None),
    ("Work", "2", "0", "0", "2", "0"),
    (None, "2", "0", "0", "+3", "0"),
    ("ID: 7", "Last,", None, None, "4", None),
]
# Wide gaps between line numbers put a header and its total into different chunks.
TIMECARD_LINES = [
    *((1, index * 40_000, *cells) for index, cells in enumerate(TIMECARD, -2)),
    (2, 1, None, "1", "1", "1", "7", "1"),
]

LOGIN_ALIASES = [
    ("old-a", "edge"),
    ("old-b", "edge"),
    ("Owl", "twin"),
    ("idle", "idle"),
    ("into-self", "idle"),
    ("loop-1", "loop-2"),
    ("loop-2", "loop-1"),
    ("into-loop", "loop-1"),
]
NICKNAMES = [("Eddie", "Edda"), ("Edda", "Edda")]

_ACCOUNT_HEADERS = "AGENT GROUP,AGENT,AGENT FIRST NAME,AGENT LAST NAME"
BATCH = {
    "calls": (
        '\ufeff"Caller",Notes,WT/SA Bonus,Date/Time,Caller\r\n\r\n'
        'EDGE,"two\r\n\r\nlines, ""quoted""",$5.00,3/4/2024 0:00,other\n'
        "old-a,,,3/10/2024 2:30,other,surplus\r\n"
        'edge,,"",3/11/2024 0:00\n,,,\nedge\n \nedge,,$1,junk'
    ),
    "dials": (
        f'{_ACCOUNT_HEADERS},EXTENSION,"A, ""b"" / CALLS count",C / CALLS count,,C / CALLS count\n'
        ",edge@a.test,Edda,Gee, 12.5,7,n/a,,1234567890\n,,,,1e2,007,1,,2,9\n"
    ),
    "contacts": "\n\nAGENT, / CALLS count\nedge@a.test,-1\nedge@b.test,4\n",
    "states": (
        "Ready / AGENT STATE TIME,AGENT,On Call / AGENT STATE TIME,DATE\n"
        "1:00:00,edge@a.test,25:00:00,2024/03/04\nx,edge@a.test,,2024/03/05\n,,,\n,a,,2024/3/5\n"
    ),
    "timecard": '\ufeff,,,,9,\r\nID: 1,"Gee, Eddie"\r\n\r\n,,,,,\r\n,1,1,1,40.00,1,extra\r\n,,,,2',
}
_FILES = [
    *(("edge", date(2024, 3, 4), kind, 0, text) for kind, text in BATCH.items()),
    *(("edge", date(2024, 3, 18), kind, 0, text) for kind, text in BATCH.items()),
    # A resend with an identical timestamp (the higher file ID breaks the tie), and empty resends.
    ("edge", date(2024, 3, 18), "contacts", 0, "AGENT,New / CALLS count,AGENT\n"),
    ("edge", date(2024, 3, 18), "timecard", 9, "\ufeff\r\n"),
    ("edge", date(2024, 3, 11), "contacts", 0, ""),
    (
        "edge",
        date(2024, 3, 11),
        "calls",
        0,
        "Date/Time,caller,WT/SA Bonus\n3/11/2024 9:00,a,\n",
    ),
    ("stray", date(2024, 3, 11), "Calls", 0, "Date/Time\n"),
]
EXPORT_FILES = [
    (file_id, site, week, kind, at(f"{week}") + timedelta(days=7 + days_late), text)
    for file_id, (site, week, kind, days_late, text) in enumerate(_FILES, 1)
]

ROWS = {
    "call_log": CALL_LOG,
    "dial_counts": ACCOUNTS,
    "contact_counts": [*ACCOUNTS[1:], ("edge@a.test", None, None, None, 5, 4)],
    "agent_states": AGENT_STATES,
    "timecard_lines": TIMECARD_LINES,
    "login_aliases": LOGIN_ALIASES,
    "nicknames": NICKNAMES,
    "export_files": EXPORT_FILES,
}


def write_edge_case_tables(sample_dir: Path, target_dir: Path) -> None:
    """Write each table as a folder of two Parquet files: sample rows and edge-case rows."""
    for table, rows in ROWS.items():
        sample = pq.read_table(sample_dir / f"{table}.parquet")
        records = [dict(zip(sample.column_names, row)) for row in rows]
        append_parquet_file(target_dir, table, sample)
        append_parquet_file(
            target_dir, table, pa.Table.from_pylist(records, sample.schema)
        )
