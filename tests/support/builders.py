"""Build individual input rows. All companies, vacancies and corrupt data here are synthetic."""

import io
import json
import zipfile
from datetime import UTC, datetime, timedelta

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(**offset):
    return BASE_TIME + timedelta(**offset)


def build_activity_data(code, additional_activities=None):
    activities = {"СвОКВЭДОсн": {"КодОКВЭД": code}}
    if additional_activities is not None:
        activities["СвОКВЭДДоп"] = additional_activities
    return {"СвОКВЭД": activities}


def company(name, code, inn="0000000001"):
    return {
        "name": name,
        "full_name": name,
        "inn": inn,
        "kpp": "001",
        "data": build_activity_data(code),
    }


def dump_record(record_id, name, code, inn="0000000001"):
    data = json.dumps(build_activity_data(code), ensure_ascii=False)
    return company(name, code, inn) | {"record_id": record_id, "data": data}


def build_zip(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP from record lists or raw content, numbering its members in descending order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for index, member in enumerate(members):
            data = (
                json.dumps(member, ensure_ascii=False)
                if isinstance(member, list)
                else member
            )
            zip_file.writestr(f"{99 - index}.json", data)
    return buffer.getvalue()


def archive(archive_id, content, fetched_at=BASE_TIME):
    return {
        "archive_id": archive_id,
        "fetched_at": fetched_at,
        "file_name": "download.zip",
        "content": content,
    }


def stored(row_id, company_name, key_skills, **other):
    defaults = {"fetched_at": BASE_TIME, "source": "api", "search_text": "developer"}
    fields = {"row_id": row_id, "company_name": company_name, "key_skills": key_skills}
    return defaults | fields | other


def build_detail_body(company_name="Нурк", skills=("Go",), **other):
    fields = {
        "name": "Developer",
        "description": "<p>Work</p>",
        "employer": {"name": company_name},
    }
    return fields | {"key_skills": [{"name": skill} for skill in skills]} | other


def detail(capture_id, url, fetched_at=BASE_TIME, status=200, **body):
    body_json = json.dumps(build_detail_body(**body), ensure_ascii=False)
    return {
        "capture_id": capture_id,
        "fetched_at": fetched_at,
        "url": url,
        "status": status,
        "body": body_json,
    }


def search(capture_id, urls, run_id=1, page=0, fetched_at=BASE_TIME):
    return {
        "capture_id": capture_id,
        "fetched_at": fetched_at,
        "run_id": run_id,
        "search_text": "developer",
        "page": page,
        "status": 200,
        "body": json.dumps({"pages": 1, "items": [{"url": url} for url in urls]}),
    }
