"""A small company dataset that covers every edge case the warehouse has a rule for.

All people, locations and malformed lines are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime

from tests.support import (
    APR,
    FEB,
    JUL,
    JUN,
    MAR,
    MAY,
    make_staged_change,
    make_employee,
)

BIG_ID = 2**62

REGIONS = [
    (1, "Americas"),
    (2, "Europe"),
    (2, "Europe"),
    (3, "Africa"),
    (4, "Oceania"),
    (5, "Atlantis"),
    (6, "Asia"),
    (None, "Nowhere"),
]
COUNTRIES = [
    ("US", "Northland", 1),
    ("DE", "Midland, Republic of", 2),
    ("ZA", "S" * 52, 3),
    ("AU", "Southland", 4),
    ("AT", "Sunken Isles", 5),
    ("TW", "Twinland", 2),
    ("TW", "Other Twinland", 2),
    ("LO", "L" * 53, 2),
    ("LO", "Longland", 2),
    ("XX", "Regionless", None),
]
LOCATIONS = [
    (100, '1 "Main" St, Rear', "00123", "Alpha", "", "US"),
    (101, " 2 Side St ", "", "Béta", "North", "DE"),
    (102, "3 Long Rd", "7", "Gamma", "", "ZA"),
    (103, "4 Empty Rd", "8", "Delta", "", "AU"),
    (104, "5 Wet Rd", "9", "", "", "AT"),
    (105, "6 Twin Rd", "1", "Zeta", "", "TW"),
    (106, "7 Lost Rd", "2", "Eta", "", "us"),
    (107, "8 Null Rd", None, "Theta", "", "US"),
    (108, "9 Lone Rd", "3", "Iota", "", "LO"),
    (109, "x" * 41, "4", "Kappa", "", "US"),
    (110, "10 Far Rd", "5", "Lambda", "", "XX"),
    (None, "11 No Rd", "6", "Mu", "", "US"),
]
DEPARTMENTS = [
    (10, "Tools", 1, 100),
    (10, "Tools", 1, 100),
    (20, "Sales\\Export", None, 101),
    (30, "Mines", 999, 102),
    (40, "Diving", None, 104),
    (50, "", None, 103),
    (60, "Lost site", None, 105),
    (70, "Either", None, 100),
    (70, "Or", None, 100),
    (80, "n" * 31, None, 100),
    (90, "Homeless", None, None),
    (None, "Nameless", None, 100),
]
JOBS = [
    ("DEV", "Programmer", "4000", "9000"),
    ("DEV", "Programmer", "004000", "9000"),
    ("BOSS", "vice PRESIDENT", "10000", "40000"),
    ("AMGR", "Assistant Manager", "9000", "6000"),
    ("CLRK", "Stock clerk", "-5", "3000"),
    ("DIVE", "Diver", "1000", "999999"),
    ("BIG", "Analyst", "1", "1000000"),
    ("TWO", "Accountant", "1", "2"),
    ("TWO", "Accountant", "1", "3"),
    ("NAN", "Clerk", "n/a", "2"),
    ("VERYLONGJOB", "Clerk", "1", "2"),
    (None, "Clerk", "1", "2"),
]
EMPLOYEES = [
    # Loaded, with fact rows.
    make_employee(
        1, job_id="BOSS", salary="24000", hire_date="1990-02-28T23:00:00-08:00"
    ),
    make_employee(
        2, manager_id=1, salary="9000", commission_pct=".15", hire_date="2005-01-01"
    ),
    make_employee(
        2,
        manager_id=1,
        salary="9000.00",
        commission_pct="0.150",
        hire_date="2005-01-01T1",
    ),
    make_employee(3, manager_id=2, salary="6000", hire_date="2018-11-04T00:00:00Z"),
    make_employee(
        4, manager_id=2, salary="6000", commission_pct=None, hire_date="2019-01-01"
    ),
    make_employee(5, manager_id=4, salary="4800.005", hire_date="2016-02-29"),
    make_employee(
        6,
        manager_id=5,
        salary="4800.01",
        first_name='Zoë "Z"',
        last_name="O\\Hara, 𝔍r\t",
    ),
    make_employee(
        7, manager_id=6, salary="3000", phone_number="5550100", first_name=""
    ),
    make_employee(8, manager_id=8, department_id=20, job_id="AMGR", salary="7000"),
    make_employee(9, manager_id=10, department_id=30, job_id="CLRK", salary="3333.33"),
    make_employee(
        10, manager_id=9, department_id=40, job_id="DIVE", commission_pct="0.125"
    ),
    make_employee(
        11, manager_id=10, department_id=20, salary="-10.37", commission_pct="0.33"
    ),
    make_employee(
        12, manager_id=999, department_id=20, salary="0", hire_date="2024-12-31"
    ),
    make_employee(
        BIG_ID, department_id=20, last_name="n" * 37, email="B", salary="833333.33"
    ),
    # Loaded, without fact rows.
    make_employee(20, department_id=None, manager_id=1),
    make_employee(21, department_id=70),
    make_employee(22, job_id="dev"),
    make_employee(23, department_id=60),
    make_employee(24, hire_date="2025-01-01"),
    make_employee(25, hire_date="2027-03-01"),
    make_employee(26, salary="833333.34"),
    make_employee(27, salary="500000", commission_pct="0.99"),
    make_employee(28, job_id="TWO"),
    # Rejected.
    make_employee(None),
    make_employee(30, last_name=None),
    make_employee(31, hire_date="2023-02-29T00:00:00Z", salary="n/a"),
    make_employee(32, salary="1e3"),
    make_employee(33, commission_pct="0.995"),
    make_employee(34, last_name="n" * 38),
    make_employee(35),
    make_employee(35),
    make_employee(35, salary="5001"),
    make_employee(3, salary="3,500"),
]
JOB_HISTORY = [
    (1, "1990-03-01T00:00:00Z", "2000-12-31T00:00:00Z", "DEV", 20),
    (1, "1990-03-01", "2000-12-31", "DEV", 20),
    (1, "1995-01-01", "1996-12-31", "DEV", 30),
    (1, "1995-01-01", "1996-12-31", "CLRK", 25),
    (1, "1999-01-01", "2003-12-30", "DEV", None),
    (1, "2004-01-05", "2010-06-30", "AMGR", 10),
    (2, "2005-01-01", "2005-12-31", "CLRK", 20),
    (2, "2006-01-01", "2023-05-31", "DEV", 20),
    (20, "2022-06-15", "2023-12-31", "DEV", 30),
    (20, "2024-01-01", "2024-01-01", "DEV", 40),
    (777, "2001-01-01", "2002-01-01", None, 10),
    (777, "2003-01-01", "2004-01-01", None, 20),
    (3, "2020-01-01", "2019-01-01", "DEV", 20),
    (3, "2020-1-1", "2021-01-01", "DEV", 20),
    (None, "2020-01-01", "2021-01-01", "DEV", 20),
]

_HEADER = "EMPLOYEE_ID,FIRST,LAST,EMAIL,PHONE,HIRED,JOB,SALARY,PCT,MANAGER,DEPARTMENT"
_FILES = {
    "north.csv": [
        "\ufeff" + _HEADER,
        '3,"Ada","No3","A3","1.555.0100","2018-11-04",DEV,6000,,2,10',
        "4,Ada,No4,A4,1.555.0100,2019-01-01,DEV,6000,,2,10",
        '40,"Bo, ""B""",New\\Hire,B40,1.2,2025-05-05,DEV,4100,\\N,"",\\N',
        "41,Cy,Twice,C41,1.2,2025-05-05,DEV,4100,,,10",
        "",
        _HEADER,
        '42,"Cut off,D42,1.2,2025-05-05,DEV,4100,,,10',
        '43,Str"ay,Quote,E43,1.2,2025-05-05,DEV,4100,,,10',
    ],
    "south.csv": [
        "44,Not,Header,F44,1.2,2025-05-05,DEV,4100,,,10",
        '40,"Bo, ""B""",New\\Hire,B40,1.2,2025-05-05T08,DEV,4100.0,"\\N",,',
        "41,Cy,Twice,C41,1.2,2025-05-05,DEV,4200,,,10",
        "45,Too,Many,G45,1.2,2025-05-05,DEV,4100,,,10,",
        "46,Bad,Boss,H46,1.2,2025-05-05,DEV,4100,,-1,10",
        ",No,Id,I47,1.2,2025-05-05,DEV,4100,,,10",
        "48," + "x" * 20_000 + ",Long,J48,1.2,2025-05-05,DEV,4100,,,10",
    ],
}
EMPLOYEE_LINES = [
    (file_name, line_number, text)
    for file_name, lines in _FILES.items()
    for line_number, text in enumerate(lines, 1)
]

STAGING_EMPLOYEES = [
    make_staged_change(
        2, FEB, salary="9500", commission_pct=None, department_id=20, job_id="AMGR"
    ),
    make_staged_change(
        3,
        FEB,
        salary="3500",
        manager_id=2,
        arrived_at=datetime(2026, 6, 1, 0, 0, 1, 999_999),
    ),
    make_staged_change(24, FEB, hire_date=date(2025, 1, 1)),
    make_staged_change(50, FEB, department_id=95, job_id="NEW", email="A50@HR.Test"),
    make_staged_change(3, MAR, salary="6000", manager_id=2, full_name="Ada No3 "),
    make_staged_change(5, MAR, hire_date=date(2016, 2, 29), department_id=None),
    # The April batch has a duplicate key, and the May batch violates every row-level rule.
    make_staged_change(4, APR, salary="1"),
    make_staged_change(4, APR, salary="2"),
    make_staged_change(6, APR, salary="7777"),
    make_staged_change(7, MAY, salary="9999", job_id="NONE"),
    make_staged_change(None, MAY),
    make_staged_change(8, MAY, email="A8@hr.test\n"),
    make_staged_change(9, MAY, phone_number="+44"),
    make_staged_change(10, MAY, full_name="n" * 42),
    make_staged_change(11, MAY, salary="500000", commission_pct="0.99"),
    make_staged_change(3, JUN, salary="3500", manager_id=2),
]
STAGING_DEPARTMENTS = [
    (10, "Tools and Dies", 101, 2, FEB),
    (95, "Start-up", 120, None, FEB),
    (20, None, 101, None, MAR),
    (30, "Refused with the rest", 102, None, MAR),
    (10, "Tools and Dies", 101, 2, APR),
]
STAGING_JOBS = [
    ("DEV", "Development Manager", 4500, 9000, FEB),
    ("NEW", "Representative", 1, 2, FEB),
    # March includes an unchanged job. April resends the other March row; May reverts to February.
    ("BOSS", "vice PRESIDENT", 10000, 40000, MAR),
    ("DEV", "Programmer", 5000, 9000, MAR),
    ("DEV", "Programmer", 5000, 9000, APR),
    ("DEV", "Development Manager", 4500, 9000, MAY),
    ("DIVE", "Deep Diver", 1, 2, MAY),
    ("DIVE", "Deep Diver", 1, 2, JUN),
    ("CLRK", "Clerk", -(2**31), 1, JUL),
]
STAGING_LOCATIONS = [
    (102, "3 Long Rd", "7", "Gamma", "", "QQ", "Unlisted", 6, "Asia", FEB),
    (120, "1 New Rd", "", "Nu", "", "DE", "Midland", 2, "Europe", MAR),
    (100, "1 Main St", "1", "Alpha", "", "US", "Northland", 4, "Oceania", APR),
    (100, "1 Main St", "1", "Alpha", "", "US", "Northland", 2, "Europe", APR),
    (101, "2 Side St", "", "Béta", "", "TOO", "Midland", 5, "Atlantis", MAY),
]

TABLES = {
    "regions": REGIONS,
    "countries": COUNTRIES,
    "locations": LOCATIONS,
    "departments": DEPARTMENTS,
    "jobs": JOBS,
    "employees": EMPLOYEES,
    "job_history": JOB_HISTORY,
    "employee_lines": EMPLOYEE_LINES,
    "staging_employees": STAGING_EMPLOYEES,
    "staging_departments": STAGING_DEPARTMENTS,
    "staging_jobs": STAGING_JOBS,
    "staging_locations": STAGING_LOCATIONS,
}
