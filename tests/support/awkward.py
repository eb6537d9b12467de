"""Generate small tables with edge cases and skewed keys. All data and corruption is synthetic.

Values are sampled from small pools and timestamps at coarse intervals, so that ties, duplicates and
boundary values are common. The first value of each key pool is a hot key with a third of the rows.
"""

import json
import random
import zipfile
from html import escape

from tests.support.builders import (
    build_activity_data,
    archive,
    timestamp_at,
    build_detail_body,
    build_zip,
)

NBSP = "\N{NO-BREAK SPACE}"
LONG_NAME = "ОБЪЕДИНЁННАЯ ДИРЕКЦИЯ МЕЖДУГОРОДНЫХ И МЕСТНЫХ ЛИНИЙ СВЯЗИ СЕВЕРА"

SHORT_NAMES = ["НУРКТЕЛ", "Нурктел", "НУРКТЕК", "ЁЛКИ-ЛАЙН", "КАКМИР", "", "ЗИКС"]
SHORT_NAMES += ["A😀BCDEF", LONG_NAME]
SHORT_NAMES += [f"ФИРМА-{number}" for number in range(40)]
WRITTEN_NAMES = [
    *(
        "ПАО НУРКТЕЛ",
        "НУРКТЕЛ, филиал",
        "ооо нурктел",
        "НУРКТЕЛЛ",
        "УРКТЕЛЬ",
        "Nurktel",
        None,
        "",
    ),
    *("ООО ", "КАКАО МИР", "ЗАО ИКС", f"ООО{NBSP}НУРКТЕЛ", 'ООО "НУРКТЕЛ"'),
    *("ООО  НУРКТЕЛ", "ABCDEF"),
    *(
        "Елки Лаи\N{COMBINING BREVE}н ООО",
        ", ООО",
        LONG_NAME[1:] + "Х",
        "ФИРМА-1",
        "АО ФИРМА-2",
    ),
    *(f"ООО ФИРМА-{number}" for number in range(3, 60, 4)),
]
CODES = ["61.10", "61", "61.10.1", "61.20", "61.99", "62.01", "46.61"]
CODES += [" 61.1", "6", "", "01.1", "Яя"]
SKILLS = [
    "Go",
    "go",
    "Go ",
    "C",
    "C++",
    "C#",
    "SQL",
    "a,b",
    "",
    ".NET",
    "++",
    "Учёт  труда",
    "😀",
]
SKILLS += ['say "hi"', "back\\E\\", "tab\t\x1f", "ＳＱＬ", f"Учёт{NBSP}труда", "x, y"]
SKILLS += ["\N{REPLACEMENT CHARACTER}"]
POSITIONS = [
    "Middle Developer",
    "developer (MIDDLE)",
    "middle developers",
    "middle_developer",
]
POSITIONS += ["", None]
STATUSES = [200] * 14 + [404, 404, 403, 403, 429, 500, None]
NOT_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"items":[]}]',
    "<html>",
    '{"a":1} x',
    "{'a':1}",
]

DESCRIPTIONS = [
    "<p>one<p>two<br>three &amp; &lt;four&gt;&nbsp;&#187;",
    "<ul><li>a<li>b<ul><li>c</ul></ul><div>inner <div>deep</div></div> tail",
    f"<!-- <div> -->x{NBSP}y<script>var a = '</div>';</script> 1 < 2",
    "",
]


def generate_edge_case_tables(seed):
    """Return generated rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "activity_codes": _make_dictionary(),
        "dictionary_archives": _make_dictionary_archives(),
        "registry_records": [
            generator.dump_record(record_id) for record_id in generator.ids(240)
        ],
        "registry_archives": [
            generator.delivery(archive_id) for archive_id in generator.ids(40)
        ],
        "stored_vacancies": [generator.stored(row_id) for row_id in generator.ids(500)],
        "name_match_labels": [
            generator.label(pair_id) for pair_id in generator.ids(80)
        ],
        "api_search_pages": generator.captures(60, generator.api_search),
        "api_vacancy_details": generator.captures(300, generator.api_detail),
        "html_search_pages": generator.captures(25, generator.html_search),
        "html_vacancy_pages": generator.captures(150, generator.html_page),
    }


def _make_dictionary_entry(code, parent_code, comment=None):
    attributes = {"section": "J", "name": f"Вид {code}", "comment": comment}
    return {"code": code, "parent_code": parent_code} | attributes


def _make_dictionary():
    parents = {
        "J": None,
        "61": "J",
        "61.1": "61",
        "61.10": "61.1",
        "61.10.1": "61.10",
        "": "J",
    }
    parents |= {
        "61.20": "61.2",
        "62.01": "46.61",
        "46.61": "6",
        "6": "62.01",
        "01.1": "01.1",
    }
    parents |= {f"d{depth}": f"d{depth + 1}" for depth in range(9)}
    entries = [
        _make_dictionary_entry(code, parent_code)
        for code, parent_code in parents.items()
    ]
    return entries + entries[:3]


def _make_dictionary_archives():
    latest_entries = [
        _make_dictionary_entry("J", None),
        _make_dictionary_entry("61", "J", ""),
        {"code": "007"},
        {"name": "no code"},
        {},
    ]
    latest_entries += [
        _make_dictionary_entry("61.1", "old"),
        _make_dictionary_entry("61.1", "61"),
    ]
    contents = [
        build_zip([_make_dictionary_entry("J", "X")]),
        build_zip(latest_entries, "not JSON"),
        build_zip([]),
        build_zip(),
        None,
    ]
    contents += [build_zip("[1]", latest_entries), build_zip(latest_entries)[:90]]
    return [
        archive(9 - day, content, timestamp_at(days=day))
        for day, content in enumerate(contents)
    ]


class _RandomDataGenerator(random.Random):
    def hot(self, pool):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def sometimes(self, edge_cases, default, probability=0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def ids(self, count):
        return [
            (number - 5) * 40_000_003 for number in self.sample(range(3 * count), count)
        ]

    def json_text(self, value):
        return json.dumps(
            value, ensure_ascii=self.random() < 0.3, indent=self.choice([None, 1])
        )

    def body(self, value):
        text = self.json_text(value)
        return self.sometimes(
            [*NOT_JSON_OBJECTS, text[:-1], text[:-9], text + "}"], text
        )

    def registry_name(self):
        template = self.sometimes(
            ["ООО {}", "ООО «{}»", 'АО "{}', 'ЗАО "{}"X"'], 'ООО "{}"', 0.2
        )
        return self.sometimes([None, ""], template.format(self.hot(SHORT_NAMES)), 0.05)

    def record(self):
        activities = [{"КодОКВЭД": code} for code in self.choices(CODES, k=3)]
        additional_activities = self.choice(
            [None, [], activities[0], activities, [7, None, {}, *activities], "61"]
        )
        incomplete_data = [
            {},
            {"СвОКВЭД": []},
            {"СвОКВЭД": {}},
            {"СвОКВЭД": {"СвОКВЭДОсн": "61"}},
            None,
        ]
        data = build_activity_data(
            self.sometimes([None], self.hot(CODES)), additional_activities
        )
        return {
            "name": self.registry_name(),
            "full_name": self.choice(["ОБЩЕСТВО", " ", "", None]),
            "inn": self.sometimes(
                [None, ""], self.hot([f"{number:04}" for number in range(90)])
            ),
            "kpp": self.choice(["001", "002", "", None]),
            "data": self.sometimes(
                incomplete_data, data | {"x.y": [[1.5, True], {"": None}]}
            ),
        }

    def dump_record(self, record_id):
        record = self.record()
        data = self.body(record["data"])
        if data and self.random() < 0.2:
            data = data.replace('"61', '"\\u0036\\u0031')
        return record | {"record_id": record_id, "data": data}

    def delivery(self, archive_id):
        def make_member():
            records = [self.record() for _ in range(self.randrange(6))]
            edge_cases = [
                {},
                {"inn": 12345678901234567890123, "data": build_activity_data("61")},
                {"data": "text"},
            ]
            return self.json_text(records + self.sample(edge_cases, self.randrange(2)))

        members = [make_member() for _ in range(self.randrange(4))]
        uncompressed_zip = build_zip(
            *members, '[{"name": "intact"}]', compression=zipfile.ZIP_STORED
        )
        corrupt_zips = [
            None,
            b"",
            b"no zip",
            uncompressed_zip[:-30],
            uncompressed_zip.replace(b"intact", b"broken"),
        ]
        corrupt_zips += [
            build_zip(*members, bad_member, "x")
            for bad_member in ('[{"a": 1}', "[{}, 1]", "{}", b"[\xff]")
        ]
        content = self.sometimes(corrupt_zips, build_zip(*members), 0.3)
        return archive(
            archive_id, content, timestamp_at(days=-30 * self.randrange(1, 12))
        )

    def skills(self):
        return [self.hot(SKILLS) for _ in range(self.randrange(7))]

    def stored(self, row_id):
        skill_text = self.choice(["", " ", "x", "+"]).join(self.choices(SKILLS, k=3))
        return {
            "row_id": row_id,
            "fetched_at": timestamp_at(
                days=-self.choice([30, 46]) * self.randrange(8),
                seconds=self.choice([0, -1]),
            ),
            "source": self.choice(["api", "html"]),
            "search_text": self.hot(
                ["go", "Go", "../a b", "поиск", "", f"rare {row_id % 50}"]
            ),
            "area": self.choice([113, None, 1]),
            "company_name": self.hot(WRITTEN_NAMES),
            "position": self.choice(POSITIONS),
            "job_description": self.choice(
                [None, "", f"<li>{skill_text}</li>", skill_text]
            ),
            "key_skills": self.sometimes([None, ", "], ", ".join(self.skills())),
        }

    def label(self, pair_id):
        names = {
            "company_name": self.hot(WRITTEN_NAMES),
            "registry_name": self.registry_name(),
        }
        return names | {
            "pair_id": pair_id,
            "same_company": self.choice([True, False, None]),
        }

    def captures(self, count, make_content):
        def make_capture(capture_id):
            days = self.randrange(4)
            half_hours = self.randrange(4)
            fetched_at = timestamp_at(
                days=days, minutes=30 * half_hours, microseconds=self.randrange(2)
            )
            metadata = {
                "capture_id": capture_id,
                "fetched_at": fetched_at,
                "status": self.choice(STATUSES),
            }
            return metadata | {"search_text": "go"} | make_content()

        rows = [make_capture(capture_id) for capture_id in self.ids(count)]
        rows += self.choices(rows, k=count // 10) + rows[:1] * (count // 2)
        self.shuffle(rows)
        return rows

    def url(self, query_probability=0.0, known=60):
        query = self.sometimes(["?a=1&b=/2?"], "", query_probability)
        return f"https://jobs.example/v/{self.hot(range(known))}{query}"

    def api_search(self):
        size = self.choice([0, 1, 2, 30, 70, 160])
        invalid_items = [{}, {"url": None}, None, 7]
        items = [
            self.sometimes(invalid_items, {"url": self.url(0.7, known=70)})
            for _ in range(size)
        ]
        pages = self.choice([0, 2, 5, 9, -1, "3", 2.5, None])
        body = self.body(
            {"pages": pages, "items": self.sometimes([None, {}, "x"], items)}
        )
        return {"run_id": self.hot(range(12)), "page": self.hot(range(8)), "body": body}

    def api_detail(self):
        salary_from = self.choice([None, 0, -5, "100", 100, 250.5, 900, 1000])
        salary = self.choice(
            [
                None,
                *({"from": salary_from, "currency": c} for c in ("RUR", "RUR", "USD")),
            ]
        )
        fields = {"description": self.choice(DESCRIPTIONS), "salary": salary}
        edge_cases = [{"employer": "x"}, {"employer": {}}]
        edge_cases += [{"name": None}, {"name": ""}, {"description": None}]
        edge_cases += [
            {"key_skills": value}
            for value in (None, {}, [{}], ["Go"], [{"name": "Go"}, None])
        ]
        body = build_detail_body(self.hot(WRITTEN_NAMES), self.skills(), **fields)
        name = body["employer"]["name"] or ""
        body["employer"]["id"] = ["1", 1, "2", "03", "", None][len(name) % 11 % 6]
        return {
            "url": self.url(),
            "body": self.body(body | self.sometimes(edge_cases, {})),
        }

    def html_search(self):
        anchor_templates = [
            '<a class="serp-item__title" href="{}">x</a>',
            "<A HREF='{}' data-x=\"a>b\" CLASS='link\tserp-item__title'>x",
            '<a class="serp-item__title-note" href="{}">x</a>',
            '<span class="serp-item__title" href="{}">x</span><a class=serp-item__title>x</a>',
            '<!-- <a class="serp-item__title" href="{}"> -->',
        ]
        anchors = "".join(
            self.hot(anchor_templates).format(escape(self.url(0.5))) for _ in range(12)
        )
        invalid_items = [{}, {"links": {}}, {"links": None}, None, 3]
        size = self.choice([0, 5, 400])
        items = [
            self.sometimes(invalid_items, {"links": {"desktop": self.url(0.1)}})
            for _ in range(size)
        ]
        state = json.dumps({"vacancySearchResult": {"vacancies": items}})
        state = self.sometimes([escape(state), state[:-2], "{}", ""], state, 0.4)
        template = self.sometimes(
            [""], f'<template id="HH-Lux-InitialState">{state}</template>'
        )
        page = f'<template id="menu">{{}}</template>{template}<main>{anchors}</main>'
        return {
            "url": "https://jobs.example/search",
            "html": self.sometimes([None, ""], page),
        }

    def html_page(self):
        span_template = '<span class="x bloko-tag__section_text">{}</span>'
        tag_template = self.choice(
            [span_template, "<li class=bloko-tag__section_text>{}"]
        )
        tags = "".join(tag_template.format(escape(skill)) for skill in self.skills())
        parts = [
            self.choice(
                [
                    '<H1 CLASS="vacancy-title">Developer</H1>',
                    "<p class=vacancy-title><b>Lead",
                ]
            ),
            f'<div class="vacancy-company-details"><img alt=">">{self.hot(WRITTEN_NAMES)}</div>',
            f"<div class='a vacancy-description'>{self.choice(DESCRIPTIONS)}</div>",
            f'<ul class="bloko-tag-list">{tags}</ul>',
        ]
        content = "".join(self.sometimes([""], part, 0.04) for part in parts)
        near_matches = "<script>'<h1 class=\"vacancy-title\">'</script><p class=vacancy-title-hint>hint"
        page = f'<body>{near_matches}{content}<div>{tag_template.format("outside")}</div></body>'
        return {
            "url": self.url(0.1),
            "html": self.sometimes([None, "", "robot check"], page, 0.05),
        }
