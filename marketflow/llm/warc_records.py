"""Encoding and decoding of WARC 1.1 response records and identical-payload revisit records."""

import base64
import hashlib
import uuid
from datetime import datetime
from urllib.parse import quote

_END_OF_HEADER = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def record_id(page_id: int | None, url: str | None, sha1: str) -> str:
    """Return a deterministic record ID for a page, so a revisit can reference its response without a lookup."""
    return uuid.uuid5(uuid.NAMESPACE_URL, ascii((page_id, url, sha1))).urn


def encode_record(page: dict, captured_at: datetime) -> bytes:
    """Encode a page as a WARC record.

    `page` holds `page_id`, `url`, `payload`, the payload's hex `sha1` and `size`, and `original`. `original` is None
    for a response; for a revisit it holds the `page_id` and `url` of the referenced response.
    """
    original = page["original"]
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    block = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id(page['page_id'], page['url'], page['sha1'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["sha1"])).decode(),
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{record_id(original['page_id'], original['url'], page['sha1'])}>",
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += page["payload"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_header("WARC/1.1", fields) + block + _END_OF_HEADER


def decode_record(record: bytes) -> dict:
    """Parse a WARC record, validating a response's payload against its declared length and digest."""
    fields, body = _split_header(record)
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    size = int(http_fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and (
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    ) != (size, digest):
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} doesn't match its digest."
        )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": (
            int(fields["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in fields else None
        ),
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "refers_to_record": (
            None if is_response else fields["WARC-Refers-To"].strip("<>")
        ),
        "url": fields["WARC-Target-URI"],
        "payload": payload if is_response else None,
    }


def _target_uri(url: str | None) -> str:
    return quote(url, _URI_PUNCTUATION) if url else "about:blank"


def _encode_header(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _END_OF_HEADER


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_END_OF_HEADER)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
