"""Management chains against following each person's managers one by one."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from table_checks import assert_same_rows, data_dir, odd_dir
from martforge.plans import hr
from martforge.plans import reporting_lines as R
from martforge.sources import read_table


def followed(manager: dict) -> list[tuple]:
    direct, below, ends = Counter(m for m in manager.values() if m), Counter(), {}
    for person in manager:
        chain, at = [], manager[person]
        while at and at not in chain:
            chain.append(at)
            at = manager[at]
        below.update(set(chain) - {person})
        ends[person] = (None, None) if at else (len(chain), chain[-1] if chain else None)
    return [(p, m, *ends[p], direct[p], below[p]) for p, m in manager.items()]


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()])
def test_reporting_lines(spark, folder):
    landed = read_table(spark, folder, "landed_lines")
    start = {(r.source, r.line_no): r.start_date for r in hr.parse(landed).collect()}
    latest, manager = {}, {}
    for r in hr.staff_sheet_load(landed).collect():
        if r.manager_name is not None:
            manager.setdefault(r.manager_name, None)
        day = start[r.source, r.line_no]
        rank = (day is not None, day and day.toordinal(), r.source, r.line_no)
        if r.full_name is not None and rank > latest.get(r.full_name, (False,)):
            latest[r.full_name] = rank
            manager[r.full_name] = r.manager_name if r.manager_name != r.full_name else None
    assert_same_rows(R.reporting_lines_job(spark, folder), followed(manager))


def test_long_chains_and_circles(spark):
    """Made-up people: a chain of 41, circles of 2, 4, 6 and 7 with people below them, and random managers."""
    draw = random.Random(6)
    manager = {f"chain {n}": f"chain {n + 1}" if n < 40 else None for n in range(41)}
    for size in (2, 4, 6, 7):
        manager |= {f"{n} of {size}": f"{(n + 1) % size} of {size}" for n in range(size)}
        manager |= {f"{n} below {size}": f"{n - 1} below {size}" if n else f"1 of {size}" for n in range(size + 3)}
    manager |= {f"p{n}": draw.choice([None, *(f"p{k}" for k in range(60) if k != n)]) for n in range(60)}
    people = spark.createDataFrame(list(manager.items()), "person string, manager string")
    assert_same_rows(R.reporting_lines(people), followed(manager))
    assert R.reporting_lines(people.limit(0)).collect() == []
