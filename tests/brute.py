"""Row-by-row re-statements of the ingestion rules in plain Python.

Used only by the tests: a deliberately simple, independent version of the
watch and video rules to compare the Spark jobs against on small tables.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

WATCH_ORDER = ["malformed", "unsupported_version", "bad_payload", "missing_key", "bad_timestamp", "bad_type"]


def _pairs_last_wins(pairs):
    return dict(pairs)


def decode(body: bytes | None):
    """JSON object of a body, or None when it is not a UTF-8 JSON object."""
    if body is None:
        return None
    try:
        text = body.decode("utf-8")
        obj = json.loads(text, object_pairs_hook=_pairs_last_wins)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    if any(isinstance(x, float) and (x != x or x in (float("inf"), float("-inf"))) for x in _scalars(obj)):
        return None  # NaN and Infinity are not JSON
    return obj


def _scalars(v):
    if isinstance(v, dict):
        for x in v.values():
            yield from _scalars(x)
    elif isinstance(v, list):
        for x in v:
            yield from _scalars(x)
    else:
        yield v


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def parse_ts(text: str):
    import re

    # The ISO-8601 forms the jobs accept: 'T' or space before the time.
    if not re.fullmatch(r"\d{4}(-\d{2}-\d{2}|\d{4}|-?W\d{2}(-?[1-7])?)([T ].*)?", text):
        return None
    try:
        d = datetime.fromisoformat(text)
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=timezone.utc)
    return d.astimezone(timezone.utc).replace(tzinfo=None)


def classify_watch(body: bytes | None, clock: datetime):
    """(outcome, row-or-None) for one watch record."""
    obj = decode(body)
    if obj is None:
        return "malformed", None
    v = obj.get("version", None) if "version" in obj else None
    if not (isinstance(v, str) and v == "1.0"):
        return "unsupported_version", None
    payload = obj["payload"] if "payload" in obj else {}
    if not isinstance(payload, dict):
        return "bad_payload", None
    vid, uid = payload.get("video_id"), payload.get("user_id")
    if not vid or not uid:
        return "missing_key", None
    if "timestamp" in obj:
        t = obj["timestamp"]
        ts = parse_ts(t) if isinstance(t, str) else None
        if ts is None:
            return "bad_timestamp", None
        from_clock = False
    else:
        ts, from_clock = clock, True
    typ = obj.get("type", "")
    sess = payload.get("session_id", "")
    br = payload.get("bytes_read", 0)
    if not (
        (typ is None or isinstance(typ, str))
        and isinstance(vid, str)
        and isinstance(uid, str)
        and (sess is None or isinstance(sess, str))
        and (br is None or is_int(br))
    ):
        return "bad_type", None
    row = dict(event_type=typ, video_id=vid, user_id=uid, session_id=sess, bytes_read=br,
               event_ts=ts, ingested_at=clock, event_day=ts.date(), from_clock=from_clock)
    return "accepted", row


UPSERT = {"video.created", "VIDEO_CREATED", "video.updated", "VIDEO_UPDATED"}
DELETE = {"video.deleted", "VIDEO_DELETED"}


def classify_video(body: bytes | None, clock: datetime):
    """(action, reason, video_id, document-or-None) for one video record."""
    obj = decode(body)
    if obj is None:
        return "skip", "malformed", None, None
    payload = obj["payload"] if "payload" in obj else {}
    if not isinstance(payload, dict):
        return "skip", "bad_payload", None, None
    vid = payload.get("id")
    if not vid:
        return "skip", "missing_key", None, None
    vid_text = str(vid) if is_int(vid) else vid if isinstance(vid, str) else json.dumps(vid)
    typ = obj.get("type")
    if typ not in UPSERT and typ not in DELETE:
        return "skip", "unknown_type", vid_text, None
    if not (isinstance(vid, str) or is_int(vid)):
        return "skip", "bad_type", vid_text, None
    if typ in DELETE:
        return "delete", None, vid_text, None
    doc = {}
    for f in ["title", "description", "upload_status", "created_at", "updated_at"]:
        x = payload.get(f, "" if f in ("title", "description", "upload_status") else None)
        if x is not None and not isinstance(x, str):
            return "skip", "bad_type", vid_text, None
        doc[f] = x
    for f in ["duration_seconds", "size_bytes"]:
        x = payload.get(f)
        if x is not None and not is_int(x):
            return "skip", "bad_type", vid_text, None
        doc[f] = x
    doc["indexed_at"] = clock
    doc["video_id"] = vid_text
    return "upsert", None, vid_text, doc
