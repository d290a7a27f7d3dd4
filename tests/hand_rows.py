"""Row factories for the raw tables. All names and values are synthetic."""

from datetime import date, datetime

SET, NO_SET = "$5.00", "$0.00"
RENAMED_LOGINS = [{"old_login": "old", "new_login": "ada"}]


def march_date(day: int) -> date:
    """Return a date in March 2024, in which the 4th, 11th, 18th and 25th are Mondays."""
    return date(2024, 3, day)


def make_call(call_id, time, caller="ada", bonus=SET, **overrides) -> dict:
    """Build a March call row. ``time`` is a string like ``"04 09:00:00"`` or a day (at 09:00)."""
    day_and_time = f"{time:02d} 09:00:00" if isinstance(time, int) else time
    row = {
        "call_id": call_id,
        "call_time": f"2024-03-{day_and_time}",
        "caller": caller,
        "bonus": bonus,
    }
    return row | {"logged_at": datetime(2024, 3, 24)} | overrides


def account(login, team=None, booked=None, declined=None, **overrides) -> dict:
    """Build a crosstab row for an account."""
    row = {"email": login and f"{login}@x.test", "agent_group": team}
    return row | {"n_booked": booked, "n_declined": declined} | overrides


def state(login, day, on_call=None, **overrides) -> dict:
    """Build an ``agent_states`` row for a day in March."""
    row = {
        "email": f"{login}@x.test",
        "work_day": f"2024/03/{day:02d}",
        "on_call": on_call,
    }
    return row | {"exported_at": datetime(2024, 4, 1)} | overrides


def timecard(*lines: str) -> list[dict]:
    """Build timecard rows for file ID 1 from pipe-delimited lines."""
    return [
        {"file_id": 1, "line_no": line_no}
        | {f"c{index}": cell or None for index, cell in enumerate(line.split("|"))}
        for line_no, line in enumerate(lines, 1)
    ]


def make_export_files(*files: tuple[str, int, str, str]) -> list[dict]:
    """Build file rows from (site, Monday in March, kind, text), with IDs from 1 in arrival order."""
    return [
        {
            "file_id": file_id,
            "site": site,
            "week_start": march_date(week_start_day),
            "kind": kind,
        }
        | {"received_at": datetime(2024, 4, 1, 0, file_id), "csv_text": text}
        for file_id, (site, week_start_day, kind, text) in enumerate(files, 1)
    ]


def make_weekly_batch(
    site, week_start_day, set_days, dials, on_call, paid_hours, first_name="Ada"
) -> list[tuple]:
    """Build a week's five export files for a single agent, Ada, with one contact per ten dials."""
    call_lines = "".join(f"3/{day}/2024 9:00,ada,{SET}\n" for day in set_days)
    account_headers = "AGENT GROUP,AGENT,AGENT FIRST NAME,AGENT LAST NAME"
    state_headers = "AGENT,On Call / AGENT STATE TIME,Ready / AGENT STATE TIME"
    csv_by_kind = {
        "calls": f"Date/Time,Caller,WT/SA Bonus\n{call_lines}",
        "dials": f"{account_headers},A / CALLS count\n,ada@x.test,{first_name},Lark,{dials}",
        "contacts": f"AGENT,A / CALLS count\nada@x.test,{dials // 10}",
        "states": f"{state_headers}\nada@x.test,{on_call},",
        "timecard": f'ID: 1,"Lark, {first_name}"\n,0,0,0,{paid_hours},0',
    }
    return [(site, week_start_day, kind, text) for kind, text in csv_by_kind.items()]
