"""Pure-Python reference implementations of ZIP, HTML and Unicode logic that SQL cannot express."""

import io
import json
import re
import unicodedata
import zipfile
from collections import Counter, defaultdict
from html.parser import HTMLParser


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_json_or_none(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def get_main_activity_code(data):
    return get_nested(data, "СвОКВЭД", "СвОКВЭДОсн", "КодОКВЭД")


def is_telecom(code):
    return (code or "").startswith("61")


def employer(name):
    return name and re.sub("(?i)ооо |ао |пао ", "", name).partition(",")[0]


def short_name(name):
    quoted = re.search('"([^"]*)', name or "")
    return quoted and quoted[1]


def pieces(text):
    return [] if text is None else text.split(", ")


def parse_skill_set(text):
    return set(pieces(text)) - {""}


def normalize_text(text):
    return unicodedata.normalize("NFKC", text).lower()


def is_word_character(character):
    return character.isalpha() or character.isdecimal()


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def ranking(skill_texts):
    """Return (skill, mentions) pairs by descending count, breaking ties by first occurrence."""
    return Counter(
        skill for text in skill_texts for skill in pieces(text)
    ).most_common()


def format_ranking_json(pairs):
    return json.dumps(dict(pairs), indent=4, ensure_ascii=False)


def get_dump_records(tables):
    records = sorted(tables.rows("registry_records"), key=lambda row: row["record_id"])
    return [
        row | {"okved": get_main_activity_code(parse_json_or_none(row["data"]))}
        for row in records
    ]


def get_telecom_names(companies):
    return {
        short_name(row["name"]) for row in companies if is_telecom(row["okved"])
    } - {None}


def stored_vacancies(tables):
    telecom_names = get_telecom_names(get_dump_records(tables))
    rows = sorted(tables.rows("stored_vacancies"), key=lambda row: row["row_id"])
    for row in rows:
        row["employer"] = employer(row["company_name"])
        row.update(
            telecom=row["employer"] in telecom_names,
            skills=parse_skill_set(row["key_skills"]),
        )
    return rows


def read_zip_members(content):
    """Return (name, records) for each member, or None if the ZIP itself is unreadable.

    An unreadable member has None in place of its records.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None

    def read_records(member):
        try:
            value = json.loads(archive.read(member).decode())
        except Exception:
            return None
        return (
            value
            if type(value) is list and all(type(r) is dict for r in value)
            else None
        )

    return [(member.filename, read_records(member)) for member in archive.infolist()]


def get_archive_records(tables):
    """Yield records from valid registry archives, oldest first."""
    archives = tables.rows("registry_archives")
    for archive in sorted(
        archives, key=lambda row: (row["fetched_at"], row["archive_id"])
    ):
        members = read_zip_members(archive["content"]) or []
        if any(records is None for _, records in members):
            continue
        for member_no, (member_name, records) in enumerate(members):
            for record_no, record in enumerate(records):
                row = {
                    "member_no": member_no,
                    "record_no": record_no,
                    "member_name": member_name,
                }
                for key in ("name", "full_name", "inn", "kpp"):
                    row[key] = None if record.get(key) is None else str(record[key])
                data = record.get("data")
                yield archive | row | {
                    "okved": get_main_activity_code(data),
                    "data": data,
                }


def get_company_versions(tables):
    dump_records = [
        row | {"fetched_at": None, "archive_id": None}
        for row in get_dump_records(tables)
    ]
    versions = [
        row for row in [*dump_records, *get_archive_records(tables)] if row["inn"]
    ]
    return group_by(versions, lambda row: row["inn"])


def captures(tables, table_name):
    """Return a table's captures deduplicated by capture_id, oldest first."""
    deduplicated = {row["capture_id"]: row for row in tables.rows(table_name)}.values()
    return sorted(deduplicated, key=lambda row: (row["fetched_at"], row["capture_id"]))


class Element:
    def __init__(self, tag=None, attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def with_class(self, class_name):
        return [
            e
            for e in self.descendants()
            if class_name in (e.attributes.get("class") or "").split()
        ]

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element()]

    def handle_starttag(self, tag, attributes):
        if tag in ("p", "div", "ul", "li", "h1", "h2", "h3", "aside", "footer", "main"):
            self.handle_endtag("p")
        if tag == "li" and [e.tag for e in self.open if e.tag in ("li", "ul")][-1:] == [
            "li"
        ]:
            self.handle_endtag("li")
        element = Element(tag, attributes)
        self.open[-1].children.append(element)
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def spaced(text):
    return text.replace("\N{NO-BREAK SPACE}", " ")


def parse_vacancy_page(capture):
    """Return the capture with its parsed ``vacancy`` (four fields) or a rejection ``reason``."""
    page = parse_html(capture["html"])
    checks = {
        "bad_status": capture["status"] == 200,
        "bad_body": capture["html"],
        "no_company": page.with_class("vacancy-company-details"),
        "no_position": page.with_class("vacancy-title"),
        "no_description": page.with_class("vacancy-description"),
        "no_skill_list": page.with_class("bloko-tag-list"),
    }
    for reason, passed in checks.items():
        if not passed:
            return capture | {"reason": reason}
    *text_elements, skill_list = (elements[0] for elements in list(checks.values())[2:])
    skills = [
        spaced(tag.text()) for tag in skill_list.with_class("bloko-tag__section_text")
    ]
    return capture | {
        "reason": None,
        "vacancy": [*(spaced(e.text()) for e in text_elements), skills],
    }


def extract_search_page_links(capture):
    """Return (origin, url) for each link on a captured search page."""
    page = parse_html(capture["html"] if capture["status"] == 200 else "")
    titles = page.with_class("serp-item__title")
    anchor_urls = [e.attributes.get("href") for e in titles if e.tag == "a"]
    templates = [
        e for e in page.descendants() if e.attributes.get("id") == "HH-Lux-InitialState"
    ]
    state = parse_json_or_none(templates[0].text()) if templates else None
    results = get_nested(state, "vacancySearchResult", "vacancies") or []
    state_urls = [get_nested(result, "links", "desktop") for result in results]
    links = [
        ("anchor", url.partition("?")[0]) for url in anchor_urls if url is not None
    ]
    return links + [("state", url) for url in state_urls if url is not None]


def columns(rows, column_names):
    return [{name: row[name] for name in column_names.split()} for row in rows]
