"""Small input tables covering edge cases. All content, including the credentials, is synthetic test data."""

from datetime import datetime

from tests.support import (
    SURVEY_HEADER,
    at,
    make_permit_file,
    make_listing_page,
    make_permit,
    make_survey_release,
    make_survey_line,
)

WEEK_5 = "/drop/a/data-feed-2021-5.csv"
WEEK_10 = "/drop/a/data-feed-2021-010.csv"

DATES = [
    None,
    "",
    "  ",
    "N/A",
    " 2020-02-29 ",
    "2021-02-29",
    "1/2/2021",
    "13/1/2021",
    "20210131",
    "2021-01-05T23:59:59",
    "2021-01-05 24:00:00",
    "1677-12-31",
    "2261-12-31",
    "9999-12-31",
    "2021-06",
    "2021-01-05\n",
    "2021-1-5",
]
UNITS = [
    None,
    "",
    "0",
    "-0",
    "1",
    "01",
    " 2 ",
    "2.0",
    "+3",
    "3.5",
    "4.",
    "4.5",
    ".5",
    "1e1",
    "-1",
    "inf",
    "-Infinity",
    "nan",
    "5d",
    "0x10",
    "1,000",
    "1e12",
    "1000000000001",
    "\t1",
    "٣",
]
PLACES = [
    None,
    "",
    "alder",
    " Alder ",
    "City of Alder",
    "city of city of Alder",
    "Aldre",
    "Alde",
    "Añil",
    "Straße",
    "Oak, Town of",
]

PERMITS = [
    *[make_permit(100 + n, pmt_date=date) for n, date in enumerate(DATES)],
    *[
        make_permit(-(2**50) * n, pmt_units=units, pmt_value=units)
        for n, units in enumerate(UNITS)
    ],
    *[
        make_permit(70_000 * (n + 1), WEEK_10, site_juris=place)
        for n, place in enumerate(PLACES)
    ],
    make_permit(1, site_state_fips=None, site_cnty_fips=None, site_state=None),
    make_permit(2, site_state_fips=None, site_state=""),
    make_permit(3, site_cnty_fips="", pmt_id=None),
    make_permit(4, site_state_fips="1", pmt_id=""),
    make_permit(5, site_cnty_fips="999"),
    make_permit(6, WEEK_10, pmt_id="SENT OFTEN", pmt_units=None),
    make_permit(7, WEEK_5, pmt_id="SENT OFTEN"),
    make_permit(8, "no week.csv", pmt_id="SENT OFTEN"),
    make_permit(9, "", pmt_date="x"),
    make_permit(10, "/drop/é 100%/it's-a-2020-53 {x}.csv"),
    make_permit(11, "/" + "long/" * 80 + "data-feed-2021-53.csv"),
    make_permit(
        12,
        "data-feed-2020-51.csv",
        extracted_description="The Homes",
        pmt_descrp="others has 4½ ft² x_1\tÉTÉ, a",
    ),
    make_permit(
        13, "data-feed-2021-2.csv", extracted_description=None, pmt_descrp="new homes"
    ),
    make_permit(
        14, "007", extracted_description="", pmt_descrp="roof " * 3000 + "home"
    ),
]

PERMIT_CSV_HEADER = "PMT_ID,PMT_DATE,PMT_UNITS,SITE_JURIS,SITE_STATE"
PERMIT_CSV_VALUES = "2021-01-09,1,Alder,QA"

PERMIT_FILES = [
    make_permit_file(
        1,
        "data-feed-2021-5.csv",
        f"{PERMIT_CSV_HEADER}\nA,{PERMIT_CSV_VALUES}\n\n  \nB,NA,,alder\nA,{PERMIT_CSV_VALUES}",
    ),
    make_permit_file(
        2,
        "data-feed-2021-5.csv",
        f'{PERMIT_CSV_HEADER},PMT_DESCRP\r\nC,{PERMIT_CSV_VALUES},"a, ""b""\r\n\r\nç"\r\n',
        0.0005,
    ),
    make_permit_file(
        3, "data-feed-2021-05.csv", f"{PERMIT_CSV_HEADER}\nD,{PERMIT_CSV_VALUES}\n"
    ),
    make_permit_file(4, "data-feed-2021-010.csv", ""),
    make_permit_file(5, "data-feed-2021-11.csv", f"\n \n{PERMIT_CSV_HEADER}\n"),
    make_permit_file(6, "data-feed-2021-12.csv", f'{PERMIT_CSV_HEADER}\nE,"unclosed\n'),
    make_permit_file(
        7,
        "data-feed-2021-13.csv",
        f"{PERMIT_CSV_HEADER}\nF,{PERMIT_CSV_VALUES},surplus\n",
    ),
    make_permit_file(
        8, "data-feed-2021-14.csv", f'{PERMIT_CSV_HEADER}\n"G"x,{PERMIT_CSV_VALUES}\n'
    ),
    make_permit_file(
        9, "data-feed-2021-53.csv", f"{PERMIT_CSV_HEADER}\nH,{PERMIT_CSV_VALUES}\n"
    ),
    make_permit_file(
        10,
        "DATA-FEED-2020-53.CSV",
        '"PMT_UNITS",X,PMT_UNITS,pmt_id\n"N/A",x,2,i\n" NA","",3\n""\n',
    ),
    make_permit_file(
        11,
        "révisé.csv.bak",
        f"{PERMIT_CSV_HEADER}\nI,{PERMIT_CSV_VALUES}\n",
        folder="/drop/../b",
    ),
    make_permit_file(12, "csv", "PMT_ID\nJ\n"),
    make_permit_file(13, "backfill_2021_00.csv", "PMT_ID\nNA\nK\n", folder=""),
    make_permit_file(
        14,
        "data-feed-permit-imputations-2021-7.csv",
        "PMT_ID,PMT_UNITS\nP1,4\nP1,5\nP2,NA\n,7\nNOBODY,1\nSENT OFTEN,2\n",
    ),
    make_permit_file(
        15,
        "data-feed-permit-imputations-2021-6.csv",
        "PMT_UNITS,PMT_ID,PMT_DATE\n9,P1,x\n3,P2,x\n",
        -5,
    ),
    make_permit_file(
        16,
        "data-feed_issued-dates-2021-02-31.csv",
        "PMT_ID,PMT_DATE\nP1,2021-01-15\nP5\n",
    ),
    make_permit_file(
        17, "data-feed_issued-dates-2021-03-01.csv", 'PMT_ID,PMT_DATE\nP2,2020-01-01\n"'
    ),
    (18, "/drop/a", "x-y-2021-99999999999.csv", at(0), b""),
    (
        19,
        "/drop/a",
        "x-y-2021-20 copy.csv",
        datetime(2021, 3, 14, 2, 30, 0, 120000),
        b"A\n1",
    ),
]

SURVEY_LINES = [
    *make_survey_release(
        "so2101c.txt",
        make_survey_line(units="5"),
        make_survey_line(units="5"),
        " ",
        make_survey_line(county="003", units="(D)"),
        make_survey_line(state="02", units="2.0"),
        make_survey_line(state="NA"),
        make_survey_line(county=""),
        make_survey_line('"Oak, Town of"'),
        make_survey_line("Straße"),
        make_survey_line("Anil"),
        make_survey_line("Long") + ",1",
        "202101,01,001,Short,1",
        "202101",
    ),
    *make_survey_release(
        "so2102c.txt",
        make_survey_line(units="7"),
        make_survey_line(month="202102", units=""),
    ),
    *make_survey_release(
        "we2101c.txt",
        "Birch,x,y,202101,01" + ",2" * 12,
        header=[
            "Place, Source ,Source,Survey,State",
            "Name\xa0,Code,Code,Date,Code",
            "not data",
        ],
    ),
    *make_survey_release(
        "ne2101c.txt", "a,b,c" + ",1" * 12, header=["_6-Digit x", "ID_", ""]
    ),
    *make_survey_release("so2112y.txt", make_survey_line("Yearly")),
    *make_survey_release("SO2101C.TXT", make_survey_line("Upper")),
    *make_survey_release("narrowc.txt", "1,2,3", "1,2,3,4"),
    *make_survey_release("emptyc.txt"),
    ("cutc.txt", 0, SURVEY_HEADER[0]),
    ("headlessc.txt", 4, make_survey_line()),
]

COUNTY_CODE_FILES = [
    (
        "a.txt",
        "\nSTATEFP|COUNTYFP|X|COUNTYNAME|STATEFP\r\n01|001|x|Zed|9\r\n \r\n01|001||Abel|9|surplus\n01|003\nNA|| \n",
    ),
    ("header only.txt", "STATE|STATEFP\n"),
    ("empty.txt", ""),
]

BASE_URL = "https://a.example/pub/"

LISTING_PAGES = [
    (
        1,
        BASE_URL,
        at(0),
        make_listing_page(
            "South Region/",
            "West Region/",
            "codes/",
            "old2101c.txt",
            ("top2101c.txt", "1K"),
        ),
    ),
    (2, BASE_URL, at(1), "<p>busy</p>"),
    (
        3,
        BASE_URL,
        at(9000),
        make_listing_page(
            "South Region/",
            "West Region/",
            "Midwest Region/",
            "codes/",
            ("top2101c.txt", "2K"),
            "top2101c.txt",
            "c.txt",
        ),
    ),
    (4, BASE_URL, at(9001), None),
    (
        5,
        BASE_URL + "South Region/",
        at(0),
        make_listing_page(
            "R&amp;D/",
            "../",
            "./",
            *[f"so210{n}c.txt" for n in range(1, 8)],
            "",
            "l&#233;.TXT.txt",
        ),
    ),
    (
        6,
        BASE_URL + "South Region/R&D/",
        at(0),
        make_listing_page("deep/", "/pub/unlisted/inner/").replace("td>", "TD>"),
    ),
    (
        7,
        BASE_URL + "unlisted/inner/",
        at(0),
        make_listing_page("../", "https://b.example/pub/"),
    ),
    (8, BASE_URL + "unlisted/", at(0), make_listing_page("inner/", "found.txt")),
    (9, BASE_URL + "Northeast Region/", at(0), make_listing_page("never reached.txt")),
    (10, BASE_URL + "Midwest Region/", at(0), "<p>no table</p>"),
    (
        11,
        BASE_URL + "codes/",
        at(0),
        make_listing_page("st01.txt", "st02.txt").replace(
            '<img src="i.gif" alt="[TXT]">', "", 1
        ),
    ),
    (12, BASE_URL + "codes/", at(0), make_listing_page("st02.txt", "st03.txt")),
    (
        13,
        "https://b.example/pub/",
        at(0),
        make_listing_page("b.txt", ("South Region/", "0")),
    ),
]

LABELED_PERMITS = [
    *[
        (n, "CHICAGO", "new home", "New Construction", "House", "Residential")
        for n in range(6)
    ],
    *[
        (
            10 + n,
            "chicago",
            "fix roof roof",
            "Repair",
            "House",
            "Commercial" if n else "Residential",
        )
        for n in range(5)
    ],
    (20, " Chicago", "Été 4½ x_1 a", "Repair", None, "Public"),
    (21, None, "", "Repair", "Shop", "Public"),
    (22, None, None, "Demolition", "Shop", "Commercial"),
    (23, None, "raze shop", "Addition", "Shop", "Commercial"),
]

LEXICON = [
    ("the", None, True),
    ("has", "ha", True),
    ("homes", "home", False),
    ("others", "other", False),
    ("other", None, True),
]

MODEL_VERSIONS = [
    *[
        (field, "v0_0_2", True)
        for field in ("jurisdiction", "permit_dwellings", "permit_month", "unit_group")
    ],
    ("jurisdiction", "v0_1_0", True),
    ("unit_group", "v0_1_0", True),
    ("permit_month", "v9", True),
    ("permit_dwellings", "v0_0_1", False),
    ("cct", "v0_0_1", True),
]

DEFAULT_MODEL_VERSIONS = (
    "jurisdiction=v0_0_2;permit_dwellings=v0_0_2;permit_month=v0_0_2;unit_group=v0_0_2"
)

PARTITION_REGISTRY = [
    ("data-feed-2021-5.csv", "weekly_files", "/drop/a", at(2)),
    ("data-feed-2021-5.csv", "weekly_files", "/drop/a", at(1)),
    ("data-feed-2021-5.csv", "weekly_files", "/drop/a", at(1)),
    ("data-feed-2021-11.csv", "weekly_files", None, at(0)),
    ("gone_2021_02_30.csv", "weekly_files", "/drop/a", at(0)),
    ("it's-a-2020-53 {x}.csv", "weekly_files", "/drop/é 100%", at(0)),
    ("cm_orig_2021_03_15", "raw_files", "/drop/a", at(0)),
    ("cm_orig_2021_02_01", "raw_files", "/drop/other", at(0)),
    ("x_2021_54", "raw_files", None, at(0)),
    ("so2102c.txt", "survey_releases", BASE_URL + "South Region/", at(0)),
    (DEFAULT_MODEL_VERSIONS, "model_combinations", "anywhere", at(0)),
    ("ill-formed", "model_combinations", None, at(0)),
]


def _make_event(
    event_id, event_type, asset, partition_key=None, minutes=0, template=None, path=None
):
    return (
        event_id,
        at(minutes),
        event_type,
        "/drop/a",
        asset,
        partition_key,
        template,
        path,
        None if path is None else 3,
    )


RUN_EVENTS = [
    _make_event(1, "planned", " ..a:b\xa0\t c. ", "k|x=1;y=2||" + "z" * 300),
    _make_event(1, "planned", " ..a:b\xa0\t c. ", "k|x=1;y=2||" + "z" * 300),
    _make_event(
        2,
        "planned",
        "{partition_path}",
        "k",
        template="{filename}{partition_path}/{other}/{upstream_partition_key}",
    ),
    _make_event(3, "planned", "a", "", template="/abs/{{filename}}"),
    _make_event(4, "planned", "a", None, template="fixed"),
    _make_event(
        5, "materialized", "cm_permit_files", "k", 5, path="D:\\lake\\a.parquet"
    ),
    _make_event(6, "materialized", "cm_permit_files", "k", 1, path="older"),
    _make_event(7, "materialized", "cm_models_cct_v0.0.1", "k", 5, path="bare"),
    _make_event(
        8, "materialized", "cm_models_unit_group_v0.0.2", "k", 4, path="/lake/x"
    ),
    _make_event(9, "materialized", "cm_models_unit_group_v0.0.2", "other", 4, path=""),
    _make_event(10, "failed", "cm_models_unit_group_v0.0.2", "k", 9),
    *[
        _make_event(20 + n, "failed", "model_combinations", partition_key)
        for n, partition_key in enumerate(
            ["f|a=v_1;b=2;a=v_3", "f|a=1;", "|=", "f|a|b=1", "f|a==1", "f|", "f"]
        )
    ],
]

TRANSFER_LOG = [
    (
        1,
        at(0),
        "/drop/a",
        "k",
        0,
        "Proxy-Authorization: Basic bWFkZTp1cA== and\r\nAuthorization: Basic eA==",
        "",
    ),
    (2, at(1), "/drop/a", "k", 7, None, "authorization: basic eA=="),
    (2, at(1), "/drop/a", "k", 7, None, "authorization: basic eA=="),
    (3, at(1), "/drop/a", "k", None, " ", "Authorization: Basic ***REDACTED***"),
    (5, at(0), "/drop/a", "sent", 0, "", ""),
    (4, at(0), "/drop/a", "sent", 1, "", ""),
    (6, at(0), "/drop/b", "k", 1, "", ""),
]

TABLES = {
    "permits": PERMITS,
    "permit_files": PERMIT_FILES,
    "survey_lines": SURVEY_LINES,
    "county_code_files": COUNTY_CODE_FILES,
    "listing_pages": LISTING_PAGES,
    "labeled_permits": LABELED_PERMITS,
    "lexicon": LEXICON,
    "model_versions": MODEL_VERSIONS,
    "partition_registry": PARTITION_REGISTRY,
    "run_events": RUN_EVENTS,
    "transfer_log": TRANSFER_LOG,
}
