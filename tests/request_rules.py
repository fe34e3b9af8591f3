"""A plain-Python statement of the request-log rules, used to check the Spark jobs row by row.

It reads the tables with pandas and applies the rules one request at a time;
it is deliberately simple and independent of the Spark code.
"""

from __future__ import annotations

import json
import os

import pandas as pd

ROUTES_NEEDING_USER = {"PUT /user/info", "PUT /user/guest/update", "GET /user/remove", "POST /contact"}
REQUIRED = {
    "POST /admin/edit/building": ["_id"], "POST /admin/save/popup": ["buildingId"],
    "POST /admin/save/carousel": ["pageType", "contentType", "contentId"],
    "PUT /admin/edit/carousel": ["id", "contentId"], "DELETE /admin/delete": ["tableType", "id"],
    "POST /contact": ["buildingId"], "POST /magazine": ["title", "cate", "date", "writer", "contentHTML"],
    "GET /user/nickname_check": ["nickname"],
}
ID_FIELDS = {
    "POST /admin/edit/building": ["_id"], "POST /admin/save/popup": ["buildingId"],
    "POST /admin/save/carousel": ["contentId"], "PUT /admin/edit/carousel": ["id", "contentId"],
    "DELETE /admin/delete": ["id"], "POST /contact": ["buildingId"],
}
BUILDING_ROUTES = {"POST /admin/save/building", "POST /user/save/building", "POST /admin/edit/building"}
TABLE_TYPES = {"carousel": "carousels", "building": "buildings", "user": "users", "popup": "popups",
               "contact": "inquiries", "magazine": "magazines"}


def load(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{table}.parquet"))


def nz(v):
    """pandas missing values to None."""
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def as_id(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v and v.isascii() and v.isdigit():
        return int(v)
    return None


def text(v):
    """A body value as the text Spark's JSON reader gives for a string field."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def reason(route, user, body, files):
    n_files = 0 if files is None else len(files)
    if route in ROUTES_NEEDING_USER and user is None:
        return "no_user"
    obj = parse(body)
    if body is None:
        if route != "GET /user/remove":
            return "malformed"
    elif not isinstance(obj, dict):
        return "malformed"
    obj = obj or {}
    if any(obj.get(f) is None for f in REQUIRED.get(route, [])):
        return "missing_field"
    if route == "GET /oauth/callback":
        p = obj.get("provider")
        if not ((p == "naver" and isinstance(obj.get("response"), dict))
                or (p == "kakao" and isinstance(obj.get("properties"), dict))):
            return "missing_field"
    if any(as_id(obj.get(f)) is None for f in ID_FIELDS.get(route, [])):
        return "bad_id"
    if (route in BUILDING_ROUTES and n_files > 20) or (route == "POST /user/save/building" and n_files == 0):
        return "bad_files"
    if route == "DELETE /admin/delete" and obj.get("tableType") not in TABLE_TYPES:
        return "unknown_table"
    return None


def requests(data_dir: str) -> list[dict]:
    df = load(data_dir, "requests").drop_duplicates(subset=["seq"])
    out = []
    for r in df.itertuples(index=False):
        files = None if r.files is None else list(r.files)
        user = None if pd.isna(r.userId) else int(r.userId)
        body = nz(r.body)
        out.append({"seq": int(r.seq), "ts": r.ts, "route": r.route, "userId": user, "body": body,
                    "obj": parse(body), "files": files, "reason": reason(r.route, user, body, files)})
    return sorted(out, key=lambda x: x["seq"])


def accepted(reqs, *routes):
    return [r for r in reqs if r["route"] in routes and r["reason"] is None]


def image_key(url):
    parts = url.split(".com/")
    return parts[1] if len(parts) > 1 else None


def keys_joined(files):
    return ",".join(image_key(u) or "" for u in (files or []))


def flag(v):
    t = text(v)
    return t is not None and t.lower() in ("true", "1")
