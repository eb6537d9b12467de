"""Tests for column expressions on fixed inputs. Malformed documents are synthetic."""

import json
import random
from html.parser import HTMLParser

from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit, repeat, struct

from skillmill.functions import names, skills, text
from skillmill.functions.activity import main_code
from skillmill.functions.json_objects import parse_object
from skillmill.functions.markup import (
    ElementSelector,
    _ParsedPage,
    markup_to_text,
    extract_elements,
)
from tests.support.tables import assert_rows_equal, collect_rows

NBSP = "\N{NO-BREAK SPACE}"


def assert_expression_results(spark, expression, cases):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], "given string"
    ).coalesce(1)
    results = collect_rows(
        input_df.select("given", expression(F.col("given")).alias("result"))
    )
    assert {row["given"]: row["result"] for row in results} == cases


def test_employer_name(spark):
    cases = {
        "ООО Ромашка": "Ромашка",
        "ооо ромашка": "ромашка",
        "ПАО Нурк, филиал": "Нурк",
        "ОАО Связь": "ОСвязь",
        "КАКАО МИР": "КАКМИР",
        "ООО  Два пробела": " Два пробела",
        f"ООО{NBSP}Нурк": f"ООО{NBSP}Нурк",
        'ООО "Кавычки"': '"Кавычки"',
        "ААО О Нурк": "АО Нурк",
        "Ф, ООО Б": "Ф",
        "ООО ": "",
        None: None,
    }
    assert_expression_results(spark, names.employer_name, cases)


def test_anchored_employer_name_preserves_whole_words(spark):
    cases = {"КАКАО МИР": "КАКАО МИР", "ЗАО Икс": "ЗАО Икс", "пао Нурк": "Нурк"}
    assert_expression_results(
        spark, lambda name: names.employer_name(name, anchored=True), cases
    )


def test_short_name(spark):
    cases = {
        'ООО "Нурк"': "Нурк",
        '"A" "B"': "A",
        'АО "Нурк': "Нурк",
        'ООО ""': "",
        "«Нурк»": None,
    }
    assert_expression_results(spark, names.short_name, cases)


def test_cyrillic_and_latin_names_normalize_to_same_value(spark):
    cases = {
        'ООО "Хвощ-Связь"': "hvosch svyaz",
        "Khvoshch Svyaz": "hvosch svyaz",
        "АО": "",
    }
    assert_expression_results(spark, names.comparable_name, cases)


def test_skill_list_parsing(spark):
    assert_expression_results(
        spark, skills.mentions, {"": [""], "a, ": ["a", ""], "a,b": ["a,b"], None: None}
    )
    assert_expression_results(
        spark, skills.skill_set, {"": [], "a, , A, a": ["a", "A"], None: []}
    )


def test_last_path_segment(spark):
    assert_expression_results(
        spark, text.last_path_segment, {"x/v/12?a=/b?": "12", "12": "12", "x/": ""}
    )


def test_json_string_escaping_matches_json_dumps(spark):
    samples = [
        "".join(map(chr, range(0x100))),
        "Я😀\N{LINE SEPARATOR}",
        "\\" + "u001F",
        "",
        'a"/',
    ]
    assert_expression_results(
        spark, text.json_string, {s: json.dumps(s, ensure_ascii=False) for s in samples}
    )


def test_only_complete_valid_objects_parse(spark):
    invalid = [
        None,
        "",
        "null",
        "1",
        '[{"a": "x"}]',
        '{"a": "x"',
        '{"a": "x"}}',
        '{"a": "x"} {}',
    ]
    invalid += [
        '{"a": "x"},{}',
        "{'a': 'x'}",
        '{"a": "x", "z": NaN}',
        '{"a": "x",}',
        '{"a": "\n"}',
    ]
    invalid += ['{"a": "x", "n": {"z": 01}}', '{"a": "x", "n": {"z": tru}}']
    invalid += ['{"a":"x"}],"closed":true}']
    cases = dict.fromkeys(invalid, False) | {
        "{}": True,
        ' {"a": "x"}\n': True,
        '{"n": 1}': True,
    }
    assert_expression_results(
        spark,
        lambda col: parse_object(col, "a string, n struct<z: int>").isNotNull(),
        cases,
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        '{"n": "1", "l": [3, {"k": 4}, [5]], "s": 6}': [None, [None, "4", None], "6"],
        '{"n": 1.5, "l": {"k": "x"}, "s": "y"}': [None, None, "y"],
        '{"n": 1, "n": 2, "l": [], "s": null}': [2, [], None],
    }

    def extract_fields(document):
        parsed = parse_object(document, "n int, l array<struct<k: string>>, s string")
        return struct(
            parsed["n"].alias("0"), parsed["l"]["k"].alias("1"), parsed["s"].alias("2")
        )

    assert_expression_results(
        spark,
        extract_fields,
        {raw_json: dict(zip("012", row)) for raw_json, row in cases.items()},
    )


def test_parses_string_exceeding_default_length_limit(spark):
    size = 21_000_000
    document = concat(
        lit('{"a": "'), repeat(F.col("id").cast("string"), size), lit('"}')
    )
    assert_rows_equal(
        spark.range(1).select(length(parse_object(document, "a string")["a"])),
        [(size,)],
    )


def test_main_code(spark):
    nested = '{"СвОКВЭД": {"СвОКВЭДОсн": {"КодОКВЭД": " 61.1"}}}'
    cases = {
        nested: " 61.1",
        json.dumps(json.loads(nested)): " 61.1",
        nested[:-1]: None,
    }
    assert_expression_results(
        spark, main_code, cases | {nested.replace("Осн", "Доп"): None}
    )


def test_elements_follow_html_tag_closing_rules(spark):
    cases = {
        "<div class=x>a<div>b</div>c</div>d": ["abc"],
        "<p class=x>a<b>b<p>c": ["ab"],
        "<p class=x>a<br>b<div>c</div>": ["ab"],
        "<ul><li class=x>a<ul><li>b</ul>c<li>d</ul>": ["abc"],
        "<dl><dt class=x>a<dd>b</dl>": ["a"],
        "<table><tr><td class=x>a<table><td>b</table>c<td>d</table>": ["abc"],
        "<table><td class=x>a<tr><td>b</table>": ["a"],
        "<div><span class=x>a</div>b": ["a"],
        "<div class=x>a</span></p>b</div>c": ["ab"],
        "<span><div class=x>a</span>b</div>c": ["ab"],
        "<a class=x><div>a</div></a>b": ["a"],
        "<a class=x><p>a</a>b": ["a"],
        "<b><div class=x>a</b>b</div>c": ["ab"],
        "<svg><title/></svg><p class=x>a": ["a"],
        "<svg><path class=x /><g>a</g></svg>": [""],
        "<div class=x />a</div>b": ["a"],
        "<script>1</script x><p class=x>a": ["a"],
        "<p class=x>a<![odd]>b &amp": ["ab &"],
        "<h1 class=x>a</h2>b": ["a"],
        "<div class=x>never closed": ["never closed"],
        "<div class=x>cut <a href='": ["cut "],
        "<img class=x>a": [""],
        "<div class=x>a<textarea>&lt;</div></textarea>b</div>c": ["a<</div>b"],
        "<div class=x>" + "<b></i>" * 50_000 + "deep": ["deep"],
    }
    assert_expression_results(
        spark,
        lambda page: extract_elements(page, found=ElementSelector("x"))["found"],
        cases,
    )


def test_selector_matches_only_elements_with_exact_class_token(spark):
    cases = {
        "<DIV title='a>b' CLASS = 'y\nx'>a</DIV><p class=x>b": ["a"],
        '<p class="x-note X" data-class="x" title="class=x">a': [],
        "<!-- <p class=x> --><script>'<p class=x>'</script><style><p class=x></style>": [],
        "<title><p class=x></title><textarea><p class=x></textarea>": [],
        '<p class="y" class="x">a': [],
        '<p class="&#120;">a': ["a"],
        None: [],
    }
    assert_expression_results(
        spark,
        lambda page: extract_elements(page, found=ElementSelector("x"))["found"],
        cases,
    )


def test_nested_selector_matches_only_descendants(spark):
    selectors = {
        "box": ElementSelector("box"),
        "tags": ElementSelector("tag", every=True, inside="box"),
    }
    page = "<i class=tag>0</i><p class='box tag'><i class=tag>1<b class=tag>2</b></i>"
    page += "<p class=box><i class=tag>3"
    assert_expression_results(
        spark,
        lambda html: extract_elements(html, **selectors)["tags"],
        {page: ["12", "2"]},
    )


def test_only_irregular_tags_fall_back_to_stdlib_parser(monkeypatch):
    original_parse_starttag = HTMLParser.parse_starttag
    fallback_tags = []

    def spy_parse_starttag(parser, i):
        end = original_parse_starttag(parser, i)
        fallback_tags.append(parser.rawdata[i:end])
        return end

    monkeypatch.setattr(HTMLParser, "parse_starttag", spy_parse_starttag)
    page = (
        '<ul id="k" class="y x"><li>a &amp; <b>b</b><LI class=x>c<li class="xx">d</ul>e'
    )
    assert _ParsedPage(page, {"found": ElementSelector("x", every=True)}).found == {
        "found": ["a & bcd", "c"]
    }
    assert fallback_tags == ["<LI class=x>"]


def test_start_tag_fast_path_matches_stdlib_parser():
    class ReferenceParser(_ParsedPage):
        parse_starttag = HTMLParser.parse_starttag

    selector_sets = [
        {
            "box": ElementSelector("y"),
            "found": ElementSelector("x", every=True, inside="box"),
        },
        {
            "items": ElementSelector(tag="li", every=True),
            "links": ElementSelector(attribute="href", every=True),
        },
    ]
    # Synthetic fragments of valid and malformed HTML.
    tags = "p div a b li ul td table h1 br svg script title plaintext DIV".split()
    attributes = [
        "",
        "/",
        ' class="x"',
        ' class="y x"',
        ' class="xy" class="x"',
        " class='x'",
    ]
    attributes += [
        ' class="&#120;"',
        ' href="a>b<c"',
        ' href=""',
        ' href="cut',
        '\vclass="x"',
    ]
    fragments = [f"<{tag}{attrs}>" for tag in tags for attrs in attributes]
    fragments += [
        *(f"</{tag}>" for tag in tags),
        "a",
        "&amp;",
        "&am",
        "<",
        '"',
        "<!--",
        "-->",
    ] * 8
    rng = random.Random(0)
    for size in [0, *[20] * 2_000]:
        page = "".join(rng.choices(fragments, k=size))
        selectors = rng.choice(selector_sets)
        actual = _ParsedPage(page, selectors)
        expected = ReferenceParser(page, selectors)
        assert (actual.found, actual.texts) == (expected.found, expected.texts), page


def test_markup_to_text(spark):
    cases = {
        " a<!-- b --><script>c</script>&lt;i&gt;&nbsp;1 < 2 &amp;amp;": f" a<i>{NBSP}1 < 2 &amp;",
        "&am<b>p;": "&amp;",
        None: None,
    }
    assert_expression_results(spark, markup_to_text, cases)
