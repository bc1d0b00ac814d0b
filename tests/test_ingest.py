"""Loading raw deliveries. The damaged files, answers and cells are made up for these tests."""

import json
import random

import pytest

from rooftally.crosscheck import render_sql
from rooftally.ingest import jobs
from rooftally.ingest.channels import IngestResult
from rooftally.ingest.corrections import upsert_corrections
from rooftally.ingest.csv_extracts import ExtractTables
from rooftally.ingest.responses import ResponseTables
from rooftally.ingest.store import ObservationStore
from rooftally.plans.jobs import refresh_from_deliveries
from rooftally.sources.tables import Tables
from tests.builders import (
    timestamp_at,
    collect_row_counts,
    make_correction,
    county,
    make_extract_file,
    collect_tuples,
    make_tables,
    make_sheet_tab,
    get_file_mtimes,
    tract,
)
from tests.comparison import assert_matches_sql

CSV_HEADER = "GEOID,NAME,variable,estimate,moe"


def test_extract_lines_are_parsed_or_rejected_with_a_reason(spark, tmp_path):
    long_name = 'a ""b"" ' * 50_000
    lines = {
        "": None,
        '"moe",variable,GEOID,NAME,estimate': None,
        'NA,V,01,"The ""Narrows"", east",1e+05': None,
        ",V,02, Zélal ,1": None,
        '"3",V,02, Zélal ,""': None,
        f'1,V,03,"{long_name}",2': None,
        '1,V,04,"cut off': "bad_shape",
        "1,V,04,Oak,2,": "bad_shape",
        '1,V,04,"Oak"s,2': "bad_shape",
        " ": "bad_shape",
        "moe,variable,GEOID,NAME,estimate": "bad_geoid",
        '1,V,04,"",(X)': "missing_text",
        "1,V,04,Oak, 2": "bad_number",
        "na,V,04,Oak,2": "bad_number",
    }
    files = [make_extract_file(1, "\r\n".join(lines))] * 2 + [
        make_extract_file(2, None, year_text="latest"),
        make_extract_file(3, "\n\r\n"),
        make_extract_file(4, None),
        make_extract_file(5, f"{CSV_HEADER},extra\n01,Oak,V,1,1,1"),
        make_extract_file(6, "GEOID,NAME,variable,moe,moe\n01,Oak,V,1,1"),
        make_extract_file(7, CSV_HEADER),
    ]
    source = make_tables(spark, tmp_path, extract_files=files)
    target = ExtractTables(spark, str(tmp_path / "loaded"))
    target.load(source.read("extract_files"))

    assert set(
        collect_tuples(
            target.observations().select("geoid", "geo_name", "estimate", "moe")
        )
    ) == {
        ("01", 'The "Narrows", east', 1e5, None),
        ("02", " Zélal ", None, 3),
        ("03", long_name.replace('""', '"'), 2, 1),
    }
    numbered = enumerate(lines.items(), start=1)
    unusable = enumerate(
        ["bad_year", "empty", "empty", "bad_header", "bad_header"], start=2
    )
    assert sorted(collect_tuples(target.rejected.read())) == [
        *((1, line_no, reason, line) for line_no, (line, reason) in numbered if reason),
        *((file_id, 0, reason, None) for file_id, reason in unusable),
    ]


def test_a_late_or_repeated_extract_never_overwrites_a_newer_one(spark, tmp_path):
    newer = make_extract_file(1, f"{CSV_HEADER}\n01,Oak,V,2,\nbroken", hours=5)
    late = make_extract_file(2, f"{CSV_HEADER}\n01,Oak,V,1,\n02,Ash,V,1,", hours=1)
    files = make_tables(spark, tmp_path, extract_files=[newer, late]).read(
        "extract_files"
    )
    target = ExtractTables(spark, str(tmp_path / "loaded"))
    for file_id in (1, 1, 2):
        target.load(files.filter(f"file_id = {file_id}"))
    assert collect_row_counts(target.observations().select("geoid", "estimate")) == {
        ("01", 2): 1,
        ("02", 1): 1,
    }
    assert target.rejected.read().count() == 1


def test_answers_are_decoded_or_quarantined(spark, tmp_path):
    header = ["tract", "A_1M", "NAME", "A_1E", "A_2PE", "county", "state"]
    good = [
        header,
        ["000100", "4", "Zélal", "7", "(X)", "001", "01"],
        ["000200", "-222222222", "Elm", "1", "1", "001", "01"],
        ["000200", "-111111111", "Elm", "-111111110", None, "001", "01"],
        ["000300", "4", "short"],
        [None, "4", "No tract", "7", "1", "001", "01"],
    ]
    older = [header, ["000100", "0", "Zélal", "0", "0", "001", "01"]]
    bodies = {
        json.dumps(good): None,
        json.dumps(older): None,
        json.dumps([header]): None,
        json.dumps(older)[:-1]: "unreadable",
        json.dumps(older) + " and a tail": "unreadable",
        json.dumps(older) + ',"error":"timeout"': "unreadable",
        json.dumps(older) + ',"ended":true} junk': "unreadable",
        json.dumps(older) + ',"end":"0"} junk': "unreadable",
        json.dumps(older) + f',"rows":{json.dumps(older)}': "unreadable",
        json.dumps([*older, "text"]): "unreadable",
        json.dumps([*older, None]): "unreadable",
        repr(older): "unreadable",
        "<html></html>": "unreadable",
        None: "unreadable",
        "[]": "bad_header",
        json.dumps([header[1:]]): "bad_header",
        json.dumps([[*header, "A_1E"]]): "bad_header",
    }
    request = {
        "acs_year": 2020,
        "table_id": "A",
        "geo_level": "tract",
        "state_fips": "01",
    }
    responses = [
        {
            "response_id": n,
            **request,
            "fetched_at": timestamp_at(-n),
            "status_code": 200,
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
    responses.append(
        {
            **responses[1],
            "response_id": 99,
            "fetched_at": timestamp_at(9),
            "status_code": 500,
        }
    )
    target = ResponseTables(spark, str(tmp_path / "decoded"))
    source = make_tables(spark, tmp_path, survey_responses=responses)
    target.rebuild(source.read("survey_responses"))

    decoded = target.decoded.read().select(
        "geoid", "geo_name", "variable", "estimate", "moe"
    )
    assert set(collect_tuples(decoded)) == {
        ("01001000100", "Zélal", "A_1", 7, 4),
        ("01001000100", "Zélal", "A_2P", None, None),
        ("01001000200", "Elm", "A_1", -111111110, None),
        ("01001000200", "Elm", "A_2P", None, None),
    }
    assert sorted(collect_tuples(target.rejected.read().drop("content"))) == [
        (0, 4, "bad_length"),
        (0, 5, "missing_geography"),
        *((n, 0, reason) for n, reason in enumerate(bodies.values()) if reason),
        (99, 0, "failed_request"),
    ]


def test_sheet_cells_are_found_by_header_and_checked(spark, tmp_path):
    rents = make_sheet_tab(
        1,
        "median_gross_rent_by_tract",
        ["Notes", " Year ", "GEOID", "Tract", "Gross Rent", "Year"],
        ["x", "2009-2013", "01001000100", " Tract 1 ", "$1,200", "ignored"],
        ["", "2009-2013", "01001000100"],
        [" ", None, ""],
        ["", "2009-2013", "1001000100", "Tract 1", "n/a"],
        ["", "2009-2013", "01001000100", "Tract 1", "$"],
    )
    no_header = make_sheet_tab(
        2, "total_housing_units", ["Geography", "Year"], ["Oak", "2013"]
    )[1:]
    no_period = make_sheet_tab(
        3, "owner_value_distribution", ["Geography", "Year"], ["Oak", "2013"]
    )
    retired = make_sheet_tab(4, "vacancy_rate", ["Geography", "Year"], ["Oak", "2013"])
    source = make_tables(
        spark, tmp_path, sheet_rows=rents + no_header + no_period + retired
    )
    imported = jobs.import_sheet_history(spark, source.folder).orderBy(
        "tab_id", "row_no"
    )
    assert collect_tuples(
        imported.select("status", "geography", "period", "measure_1")
    ) == [
        ("ok", "Tract 1", "2009-2013", 1200),
        ("ok", None, "2009-2013", None),
        ("bad_geoid", None, None, None),
        ("bad_number", None, None, None),
        *[("bad_tab", None, None, None)] * 3,
    ]


def test_reloading_a_release_replaces_it_and_leaves_other_files_alone(spark, tmp_path):
    rows = [county("A_1", 1, acs_year=2018), county("A_1", 2), tract(1, "B_1", 3)] * 2
    fetched = make_tables(spark, tmp_path, observations=rows).observations
    store = ObservationStore(spark, str(tmp_path / "store"))
    store.load(fetched)
    assert collect_row_counts(store.read()) == collect_row_counts(fetched.distinct())
    before = get_file_mtimes(store.path)

    store.load(fetched.filter("estimate = 3"))
    assert collect_row_counts(store.read().select("acs_year", "estimate")) == {
        (2018, 1): 1,
        (2019, 3): 1,
    }
    assert before.items() <= get_file_mtimes(store.path).items()


def test_corrections_can_be_applied_in_portions_in_any_order_and_twice(
    spark, small_data
):
    tables = Tables(spark, small_data)
    stepwise = tables.observations
    for portion in (2, 0, 1, 2):
        stepwise = upsert_corrections(
            stepwise, tables.corrections.filter(f"correction_id % 3 = {portion}")
        )
    assert collect_row_counts(stepwise) == collect_row_counts(
        upsert_corrections(tables.observations, tables.corrections)
    )


def test_versions_of_a_much_corrected_estimate_join_up_across_slices(
    spark, tmp_path, many_partitions
):
    # Long runs of one value, so that some slices hold no change at all.
    values = [5] * 150 + [None] * 200 + [1, 2] * 20 + [2] * 200
    feed = [
        make_correction(n, n // 2 * 2 % 7 + n, county("A_1", v))
        for n, v in enumerate(values)
    ]
    feed += [make_correction(9000, 0, county("A_2", None))] * 2
    source = make_tables(
        spark, tmp_path, observations=[county("A_1", 5)] * 2, corrections=feed
    )
    versions = jobs.estimate_versions(spark, source.folder)
    assert_matches_sql(versions, render_sql("estimate_versions"), source.folder)


def test_the_channel_that_fetched_a_value_last_wins_and_bad_input_is_kept(
    spark, tmp_path
):
    header = ["NAME", "VE", "state", "county"]
    answer = [header, *(["Oak", "2", "01", code] for code in ("001", "003", "005"))]
    request = {
        "acs_year": 2020,
        "table_id": "V",
        "geo_level": "county",
        "state_fips": "01",
    }
    response = {
        "response_id": 1,
        "fetched_at": timestamp_at(3),
        "status_code": 200,
        **request,
    }
    source = make_tables(
        spark,
        tmp_path,
        survey_responses=[{**response, "response_id": 2, "body": "timeout"}],
        crosscheck_responses=[{**response, "body": json.dumps(answer)}],
        extract_files=[
            *(
                make_extract_file(n, f"{CSV_HEADER}\n0100{n},Oak,V,1,", hours=n)
                for n in (1, 3, 5)
            ),
            make_extract_file(9, f"{CSV_HEADER}\nbroken"),
        ],
    )
    deliveries = IngestResult(spark, str(tmp_path / "deliveries"))
    published = refresh_from_deliveries(spark, source.folder, deliveries.folder)
    assert sorted(
        collect_tuples(deliveries.store.read().select("geoid", "estimate"))
    ) == [
        ("01001", 2),
        ("01003", 1),
        ("01005", 1),
    ]
    assert collect_tuples(deliveries.extracts.rejected.read()) == [
        (9, 2, "bad_shape", "broken")
    ]
    assert collect_tuples(deliveries.responses.rejected.read()) == [
        (2, 0, "unreadable", "timeout")
    ]
    assert collect_tuples(published.select("period", "measure_1")) == [("2016-2020", 1)]


@pytest.mark.parametrize("job", [jobs.ingest_extract_files, jobs.extract_rejects])
def test_randomly_damaged_extracts_are_read_as_the_sql_reads_them(spark, tmp_path, job):
    chance = random.Random(11)
    noise = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "NA",
        "e",
        "-",
        ".",
        "é",
        "\\",
        "",
    ]

    def damaged_body():
        lines = [f'0{chance.randrange(60)},"Oak, AB",V{n},1.5e2,' for n in range(4)]
        body = "\n".join([CSV_HEADER, *lines])
        for _ in range(chance.randrange(5)):
            start = chance.randrange(len(body) + 1)
            body = (
                body[:start]
                + chance.choice(noise)
                + body[start + chance.randrange(2) :]
            )
        return body

    files = [
        make_extract_file(n, damaged_body(), hours=chance.randrange(3))
        for n in range(1500)
    ]
    folder = make_tables(spark, tmp_path, extract_files=files).folder
    assert_matches_sql(job(spark, folder), render_sql(job.__name__), folder)
