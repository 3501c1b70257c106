"""Small edge-case versions of all input tables, with nulls, ties, zeros, duplicates and invalid values.

All data here, including the deliberately malformed text, is synthetic.
"""

import random
from datetime import datetime, timedelta

from tests.support import add_parquet_file
from weighbridge.sources import schemas


def _generate_buildings(rng):
    for pubid in range(260):
        cendiv, weight = rng.choice([1, 1, 1, 2, 2, 9, 77, None]), rng.choice(
            [1.37, 2.9, 14.3, 11.1, 61.7, 903.0]
        )
        row = {
            "pubid": pubid,
            "cendiv": cendiv,
            "pba": rng.choice(
                ["02", " 2", "02 ", "04", "18", "26", "26", "91", "2?", "", None]
            ),
            "sqft": rng.choice([1001.0, 1001.0, 2513.0, 80_021.0]),
            "wkhrs": rng.choice([0.0, 41.0, 41.0, 61.3, 168.0]),
            "wkhrsc": rng.choice([1, 3, 3, 7, 8, None]),
            "nwker": rng.choice([0, 12, 400, -3, None]),
            "yrcon": rng.choice([1950, 2001, 0, None]),
            **{
                flag: rng.choice([0] * 12 + [1, 9, None])
                for flag in ("zsqft", "zwkhrs", "zwkhrsc")
            },
            "finalwt": weight,
            **{
                name: weight * rng.choice([0.0, 0.5, 1.5])
                for name in schemas.BUILDING_REPLICATES
            },
        }
        if cendiv != 1 and rng.random() < 0.35:
            bad_value = rng.choice([None, None, 0.0, -0.3])
            row[rng.choice(["sqft", "wkhrs", "finalwt", "finalwt1", "finalwt197"])] = (
                bad_value
            )
        yield row


def _generate_codebook(rng):
    divisions = [
        "'1' = 'North'",
        "",
        "2 = A = B, é ",
        "'01' = Again",
        "x = None",
        "9=No",
    ]
    yield {"var_name": "CENDIV", "format_codes": "\r\n".join(divisions)}
    yield {
        "var_name": "PBA",
        "format_codes": "'02' = Baker's\r\n '4.0'  = \r\n1e1 = Ten\r\n26 = One\nline\r\n",
    }
    yield {"var_name": "WKHRSC", "format_codes": None}
    yield {"var_name": "ZSQFT", "format_codes": "0 = Reported"}


def _generate_households(rng):
    for doeid in range(-3, 150):
        region = rng.choice([1, 2, 3, 4, 9, None])
        missing = [] if region == 1 else [-2.0, 0.0, None]
        yield {
            "doeid": doeid,
            "regionc": region,
            "division": rng.choice([1, 1, 2, 2, rng.randrange(40), None]),
            "uatyp": rng.choice(["U", "U", "R", "u", None]),
            "internet": rng.choice([0, 1, 1, -8, None]),
            "heathome": rng.choice([1, 1, 1, 0, -9, None]),
            **{
                col: rng.choice([60.0, 68.5, 72.0, *missing])
                for col in ("temphome", "tempgone", "tempnite", "nweight")
            },
            **{
                col: rng.choice([30.0, 95.0, 0.0, None])
                for col in schemas.HOUSEHOLD_REPLICATES
            },
        }


RAW_CSV_FILES = {
    "a/plain.csv": [
        "DOEID,REGIONC,TEMPHOME,NWEIGHT,BRRWT1,DOEID",
        "1,2,68.5,10,11,x",
        "1,2,68.5,10,11,x",
        '"2","NA","",-3,"a ""b"", c",',
        "003,1,NA,,,",
        "-4,1,1,1,1,1",
        "5,2147483648,1,1,1,1",
        "6,1.0,1,1,1,1",
        "7,1,1e3,1,1,1",
        "8,1,.5, 1,1,1",
        "9,1,1,1\n,1,1",
        "1234567890123456789,1,1,1,1,1",
        "٣,1,1,1,1,1",
        "NA,1,1,1,1,1",
        "",
        "10,1",
        "11,1,1,1,1,1,1",
        '12,1,1,1,"open,1',
        '13,1,1,1,in"side,1',
        '14,1,1,1,"closed"early,1',
        '15,1,1,1,"' + 'long, ""note"" ' * 4000 + '",1',
        "DOEID,REGIONC,TEMPHOME,NWEIGHT,BRRWT1,DOEID",
    ],
    "b/später ../x.csv": [
        '"NOTE, ""X""","DOEID",brr_batch,TEMPHOME',
        '",",1,k,',
        "n,2,k,warm",
        "n,2,k,70",
    ],
    "B.csv": ["DOEID", "2", '""', "", "16"],
    "no_id.csv": ["REGIONC,BRRWT9", "1,", "2,3"],
    "nothing_chosen.csv": ["A,B", "1,2"],
    "broken_header.csv": ['"DOEID,A', "1,2"],
    "empty_header.csv": ["", "1"],
    "only_header.csv": ["DOEID,,"],
    "no_header.csv": [None, "1,2", "3,4"],
}


def _generate_household_lines(rng):
    for file_name, lines in RAW_CSV_FILES.items():
        received_at = datetime(2018, 1, 1 if file_name.startswith("a/") else 2)
        for line_no, text in enumerate(lines, start=1):
            if text is not None:
                yield {
                    "file_name": file_name,
                    "line_no": line_no,
                    "line_text": text,
                    "received_at": received_at,
                }


def _generate_home_waves(rng):
    for year in (2009, 2015, 2020):
        for home_id in range(120):
            missing = [None, 0.0] if home_id >= 80 else []
            yield {
                "id": home_id,
                "survey_year": year,
                "w": rng.choice([3.0, 7.5, 20.0, *missing]),
                "division": rng.choice(
                    ["East", "West"]
                    if home_id < 80
                    else ["North", f"Only {year}", None]
                ),
                "rurality": rng.choice(
                    ["urban", "urban", "rural", "rural", f"Urban {year}", None]
                ),
                "tv_n": rng.choice([1.0, 2.0, 5.0, *missing]),
                "tv_type": rng.choice(["tube", "flat", f"kind {year}", None]),
            }


def _generate_home_replicates(rng):
    for year, replicates in ((2009, [0, 1, 2, 7]), (2015, [-1, 1, 2]), (1999, [1])):
        for home_id in range(125):
            for replicate in replicates:
                if home_id < 80 or (home_id % 9 and rng.random() < 0.8):
                    weight = rng.choice(
                        [2.0, 11.0, 31.0]
                        + ([None, 0.0, -0.7] if home_id >= 100 else [])
                    )
                    yield {
                        "id": home_id,
                        "survey_year": year,
                        "repl": replicate,
                        "w": weight,
                    }


def _generate_internet_summary(rng):
    for area in range(60):
        metrics = {
            name: rng.choice([0.0, 0.25, 0.5, None])
            for name in schemas.INTERNET_SUMMARY.columns
        }
        yield {**metrics, "division": f"area {area}"}


PERSON_IDS = [*range(-40, 0), *range(9_900, 10_203), 50_000, 70_000, 70_001]


def _generate_respondents(rng):
    for seqn in PERSON_IDS:
        yield {
            "seqn": seqn,
            "riagendr": rng.choice([1, 1, 2, 2, 0, 3, None]),
            "ridageyr": rng.choice([3, 19, 20, 64, None]),
            "dmdeduc2": rng.choice([1, 4, 5, 9, None]),
            "ridstatr": rng.choice([2] * 8 + [1, None]),
        }


def _generate_dental_exams(rng):
    for seqn in [*PERSON_IDS, 123_456]:
        yield from [
            {"seqn": seqn, "ohddests": rng.choice([1] * 9 + [0, 2, 3, 8, None])}
        ] * rng.choice([0, 1, 1, 3])


def _generate_tree_readings(rng):
    for reading_id in rng.sample(range(2000), 700):
        yield {
            "reading_id": reading_id,
            "tree": rng.choice(
                ["sensor", "sensor", f"t{rng.randrange(90)}", "T1", "t1 ", None]
            ),
            "age": rng.choice(
                [0.0, 95.0, 95.0, 640.0, 2100.0, -5.0, rng.uniform(0, 2000), None]
            ),
            "circumference": rng.choice([10.0, 10.0, 55.5, 170.0, 1700.0, None]),
            "measured_at": rng.choice(
                [
                    None,
                    *(
                        datetime(2015, 1, 31, 23, 59) + timedelta(d)
                        for d in (0, 1, 400)
                    ),
                ]
            ),
        }


def _generate_batting(rng):
    for _ in range(300):
        row = {
            "playerid": rng.choice(
                [
                    "ace",
                    "ace",
                    "Ace",
                    "",
                    f"p{rng.randrange(25)}",
                    f"p{rng.randrange(25)}",
                    None,
                ]
            ),
            "yearid": rng.choice([1999, 2000, 2016, 2016, None]),
            "stint": rng.choice([1, 2]),
            "lgid": rng.choice(["A", "N", None]),
            **{
                name: rng.choice([0, 10, 15, 20, 45, -15, None])
                for name in ("ab", "h", "hr", "sb", "hbp")
            },
        }
        yield from [row] * rng.choice([1, 1, 2])


TABLE_GENERATORS = [
    (schemas.BUILDINGS, _generate_buildings),
    (schemas.CODEBOOK, _generate_codebook),
    (schemas.HOUSEHOLDS, _generate_households),
    (schemas.HOUSEHOLD_LINES, _generate_household_lines),
    (schemas.HOME_WAVES, _generate_home_waves),
    (schemas.HOME_REPLICATES, _generate_home_replicates),
    (schemas.INTERNET_SUMMARY, _generate_internet_summary),
    (schemas.RESPONDENTS, _generate_respondents),
    (schemas.DENTAL_EXAMS, _generate_dental_exams),
    (schemas.TREE_READINGS, _generate_tree_readings),
    (schemas.BATTING, _generate_batting),
]


def generate_edge_case_rows(table) -> list[dict]:
    rng = random.Random(table.name)
    rows = list(
        next(
            generator for candidate, generator in TABLE_GENERATORS if candidate is table
        )(rng)
    )
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(data_dir) -> None:
    for table, _ in TABLE_GENERATORS:
        rows = generate_edge_case_rows(table)
        add_parquet_file(data_dir, table, rows[::2])
        add_parquet_file(data_dir, table, rows[1::2])


def write_empty_tables(data_dir) -> None:
    for table, _ in TABLE_GENERATORS:
        add_parquet_file(data_dir, table, [])
