"""Sample landing files, small enough to verify by hand. All names and figures are synthetic."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

_PREAMBLE = "Filters\nRegion filter: All\n\n"
MAPS_HEADER = (
    _PREAMBLE + '"CountryTerritoryArea","BCIs","Isolates","PerMillion","AST","Result"\n'
)
INDICATOR_FILE = "north/System/Implementation indicators_All.csv"


def maps_file(year: int, specimen: str) -> str:
    return f"north/Coverage/Global maps of testing_{year}-{specimen}.csv"


FILES = {
    maps_file(2022, "BLOOD"): MAPS_HEADER
    + '"Brava",400,100,1,90,90\nCalma,600,300,1,210,70\n',
    maps_file(2023, "BLOOD"): MAPS_HEADER
    + '"Brava",10,50,1,5,10\nCalma,NA,NA,NA,-,NA\n',
    maps_file(2018, "URINE"): MAPS_HEADER + "C<U+00F4>te d<U+2019>Ivoire,1,1,1,1,100\n",
    "north/Coverage/Testing coverage by infection type_All.csv": (
        _PREAMBLE + 'Year,Specimen\n2022,"BLOOD",2,1,400,300,1,2,3,4,5\n'
    ),
    "north/Signal/Testing coverage by bacterial pathogen and antibiotic.csv": (
        "Year,Specimen,Pathogen,Antibiotic\r\n"
        '2022,"BLOOD","Bacillus a","Velomycin",2,1,400,300,0,5,10,15,20\r\n'
        '2022,"BLOOD","Bacillus b","Velomycin",2,1,400,300,0,5,30,35,40\r\n'
        '2023,"BLOOD","Bacillus a","Velomycin",1,0,50,5,0,5,50,55,60\r\n'
        '2023,"BLOOD","Bacillus a","",1,0,50,5,0,5,99,99,99\r\n'
    ),
    "north/Signal/Testing coverage by infection type and bacterial pathogen_2022.csv": (
        "Year,Specimen,Pathogen\n2022,BLOOD,Bacillus c,2,1,400,300,0,5,10,15,20\n"
    ),
    INDICATOR_FILE: (
        "Names,Count,Percentage\n"
        'Reference laboratory\n"Available",4,40\n"Not available",6,60\n'
        "Quality assurance\nAvailable,1,10\n"
    ),
    "north/System/Numbers of CTAs reporting data_All.csv": (
        "Year,Total,Enrolled,Any,Thorough\n2022,10,8,4,2\n2023,10,8,6,3\n"
    ),
    "north/readme.txt": "Not an export, 1, 2\n",
}


def write_landing_files(folder: Path, files: Mapping[str, str] = FILES) -> str:
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def upload(
    inbox: Path, name: str, files: Mapping[str, str], mtime_minutes: int
) -> None:
    write_landing_files(inbox / name, files)
    for path in files:
        os.utime(inbox / name / path, (mtime_minutes * 60, mtime_minutes * 60))
