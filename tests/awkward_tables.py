"""Small input tables of edge-case rows. All names and corrupted text are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan

from petrilake.schemas import FLOAT, INT, SILVER
from tests.support import make_file_lines

_random = random.Random(7)

NUMBER_CELLS = [
    *["1", "25", "300", "4.5", "80.25", "2020", "2021"] * 4,
    *[
        "",
        "NA",
        " NA ",
        "na",
        "-",
        " -",
        "--",
        "+7",
        "-0",
        "12.7",
        "-12.7",
        "5.",
        ".5",
        ".",
    ],
    *[
        "1e+05",
        "1E2",
        "1e",
        "1e39",
        "NaN",
        "Inf",
        "-Infinity",
        "0x1A",
        "1f",
        "2d",
        "1_000",
    ],
    *[
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649.5",
        "000000000000042",
        "1 2",
    ],
    *[" 8\t", "\x0b9\x0c", "\u00a09", "9\u2028", "\x019", "\u0663"],
    *['"6"', '"1,204"', '" 3 "', '""'],
]
TEXT_CELLS = [
    *["BLOOD", "URINE", '"STOOL"', "Available", '"Available"', "Alpha", '"Beta"'] * 3,
    *[
        "",
        "NA",
        " Alpha",
        '"Gamma, Republic of"',
        '"The ""Old"" Coast"',
        'half"quote',
        '"open',
    ],
    *["C<U+00F4>te d<U+2019>Ivoire", "Yearnella", "Filters Bay", "Namesland"],
    *["\U0001f9ea", "\uff5e"],
]
YEAR_CELLS = ["2020", "2021", "2024", '"2023"', "NA", "x"]
TITLES = ["Title one", '"Title two" ']
AREAS = [
    *[
        None,
        "",
        " ",
        "Alpha",
        "alpha",
        " Alpha ",
        "Alphb",
        "Other areas",
        "\U0001f9ea",
        "\uff5e",
    ],
    *[
        "Northern Isle",
        "Northern Isles",
        "Northern Islet",
        "Nortern Islet",
        "NORTERN ISLET",
    ],
    *[
        "Caf<U+00E9> Coast",
        "Caf<U+00e9> Coast",
        "Café Coast",
        "Cafe\u0301 Coast",
        "CAFÉ COAST",
    ],
    *["<U+003C>U+0041>", "<U+0000><U+D800><U+12><U+1F9EA>", "sevench", "sevenchs"],
]
NAMES = {
    "report_year": [None, 2018, 2019, 2020, 2020, 2021, 2022, 2023, 2023, 2024],
    "area_name": AREAS,
    "raw_infection_type": [None, "", "BLOOD", "BLOOD", "URINE", "blood"],
    "specimen": [None, "", "BLOOD", "BLOOD", "BLOOD", "URINE", "SPUTUM"],
    "pathogen_name": [None, "", "Bacillus a", "Bacillus a", "Bacillus b", "bacillus b"],
    "antibiotic_name": [
        None,
        "",
        " ",
        "Velomycin",
        "Velomycin",
        "velomycin",
        "Zilvactam",
    ],
    "indicator_name": [None, "", "Laboratory", '"Laboratory"'],
    "status": [None, "Available", "available", "Available ", "Not available"],
    "infection_type": [None],
}
NUMERIC_VALUES = {
    INT: [None, None, 0, -3, 1, 4, 5, 8, 10, 40, 100, 100, 2**31 - 1],
    FLOAT: [None, nan, inf, -inf, 0.0, -0.0, -1.5, 2.25, 7.0, 49.5, 50.0, 120.0],
}

MAPS = "Global maps of testing_{}.csv"
INDICATORS = "Implementation indicators_All.csv"
SIGNALS = "Testing coverage by bacterial pathogen and antibiotic_2020.csv"
# Maps each file name to its header and cell types: y = year, t = text, n = number.
LAYOUTS = {
    **dict.fromkeys(
        map(
            MAPS.format,
            ["2020-BLOOD", "2021-URINE", "2021-URINE (1)", "2024-Stool", "All"],
        ),
        ("CountryTerritoryArea,A,B,C,D,E", "tnnnnn"),
    ),
    MAPS.format("2019-x_2022-A.csv-STOOL"): (
        "A,CountryTerritoryArea,B,C,D,E",
        "tnnnnn",
    ),
    "Testing coverage by infection type_All.csv": ("Year,Specimen", "yt" + "n" * 9),
    "Testing coverage by infection type and bacterial pathogen": (
        "Year,Name",
        "ytt" + "n" * 9,
    ),
    SIGNALS: ('"Year","Specimen"', "yttt" + "n" * 9),
    INDICATORS: ("Names,Count,Percentage", "tnn"),
    "Numbers of CTAs reporting data_All.csv": ("Year,Total", "ynnnn"),
    "Capacity by year_All.csv": (
        '"Area",2019, 2020,20211,"2022",2019,Total',
        "tnnnnnn",
    ),
    "global maps copy_2021-BLOOD.csv": ("CountryTerritoryArea", "tnn"),
    "notes 100%+ [a]{b}*?#%20.txt.gz": ("Year", "tt"),
}
FOLDERS = [
    "north/Layer/",
    "_hidden/.layer/",
    "x_2018-URINE.csv/a=b:c é/",
    "",
    "../up//~volume-3/",
]


def _file(file_name: str) -> list[str]:
    header, cell_types = LAYOUTS[file_name]
    choices = {"t": TEXT_CELLS, "n": NUMBER_CELLS, "y": YEAR_CELLS}
    noise_lines = [
        "",
        " \t",
        "\u00a0",
        "Filters",
        "Region filter: All",
        header,
        *TITLES,
    ]
    preamble_lines = [
        "Filters",
        header.upper(),
        header,
        f"{header},Extra",
        "\ufeffMarked",
    ]
    lines = _random.sample(preamble_lines, 2)
    for _ in range(_random.randrange(12, 30)):
        is_clean = _random.random() < 0.4
        cells = [
            _random.choice(choices[code][: 7 if is_clean else None])
            for code in cell_types
        ]
        cells = _random.choice([cells] * 6 + [cells[:2], cells[:-1], [*cells, ""]])
        line = _random.choice([",".join(cells)] * 3 + [_random.choice(noise_lines)])
        lines += [line] * _random.choice([1, 1, 2])
    return lines


def _generate_landing_lines() -> list[dict]:
    rows = []
    for folder in FOLDERS:
        for name in LAYOUTS:
            rows += make_file_lines(
                folder + name, _file(name), step=_random.choice([1, 3, 20_000])
            )
    for path, lines, step in [
        ("copies/b", ["x", "", "y"], 1),
        ("copies/a", ["x", "", "y"], 70_000),
        ("copies/swapped", ["y", "", "x"], 1),
        ("copies/longer", ["x", "", "y", ""], 1),
        ("copies/blank", [""], 1),
        (f"footnote/{SIGNALS}", ['"' + "a long, long note " * 1200 + '"'], 1),
        (
            f"footnote/{MAPS.format('2020-BLOOD')}",
            ['"' + 'a ""note"", ' * 1800 + '",1'],
            1,
        ),
    ]:
        rows += make_file_lines(path, lines, step)
    return _random.sample(rows, len(rows))


def _generate_export_drops(landing_rows: list[dict]) -> list[dict]:
    def get_redelivered_lines(path: str) -> list[str]:
        return [row["line_text"] for row in landing_rows if row["file_path"] == path][
            1:
        ]

    drops, start_ts = [], datetime(2025, 3, 30)
    for folder in [*FOLDERS[::3], "south/"]:
        for name in LAYOUTS:
            texts = [
                _random.choice(["", "\ufeff", "\ufeff\ufeff"])
                + _random.choice(["\n", "\r\n", "\r", "\n\r"]).join(lines)
                + _random.choice(["", "\n", "\r\n\r\n"])
                for lines in (
                    _file(name),
                    _file(name),
                    get_redelivered_lines(folder + name),
                )
            ]
            for text in _random.choices(
                [*texts, *texts, "", "\ufeff"], k=_random.randrange(1, 5)
            ):
                drop_ts = start_ts + timedelta(minutes=30 * _random.randrange(40))
                drop_ts += timedelta(microseconds=_random.choice([0, 0, 1]))
                drops.append(
                    {
                        "file_path": folder + name,
                        "file_text": text,
                        "landed_at": drop_ts,
                    }
                )
    drops += [drop | {"file_text": "tie,1,2"} for drop in drops[:6]]
    drop_ids = _random.sample(range(-50, 5000), len(drops))
    return [drop | {"drop_id": drop_id} for drop, drop_id in zip(drops, drop_ids)]


def _generate_typed_rows(table: str, count: int, **overrides: list) -> list[dict]:
    choices = NAMES | overrides
    rows = [
        {
            field.name: _random.choice(
                choices.get(field.name) or NUMERIC_VALUES[field.dataType]
            )
            for field in SILVER[table]
        }
        for _ in range(count)
    ]
    return [*rows, *_random.choices(rows, k=count // 5), {}]


def _selections() -> list[dict]:
    slicer_values = {
        "report_years": NAMES["report_year"],
        "areas": AREAS,
        "specimens": NAMES["specimen"],
        "pathogens": NAMES["pathogen_name"],
        "antibiotics": NAMES["antibiotic_name"],
    }
    return [
        {"selection_id": selection_id}
        | {
            name: _random.choice(
                [None, [], _random.choices(values, k=_random.randrange(1, 6))]
            )
            for name, values in slicer_values.items()
        }
        for selection_id in range(120)
    ]


_LANDING_LINES = _generate_landing_lines()
ROWS = {
    "landing_lines": _LANDING_LINES,
    "export_drops": _generate_export_drops(_LANDING_LINES),
    "coverage_maps": [
        *_generate_typed_rows("coverage_maps", 300),
        {
            "report_year": 2017,
            "area_name": "Left long ago",
            "raw_infection_type": "CSF",
        },
    ],
    "macro_coverage": _generate_typed_rows("macro_coverage", 40),
    "pathogen_infection_coverage": _generate_typed_rows(
        "pathogen_infection_coverage",
        150,
        pathogen_name=[*NAMES["pathogen_name"], "Unlisted"],
    ),
    "pathogen_antibiotic_coverage": _generate_typed_rows(
        "pathogen_antibiotic_coverage", 900
    ),
    "cta_reporting_status": _generate_typed_rows("cta_reporting_status", 12),
    "system_indicators": _generate_typed_rows(
        "system_indicators", 30, percentage=[None, nan, inf, 2.5, 7.25]
    ),
    "slicer_selections": _selections(),
}
