"""Column functions: JSON fields, composite keys, UTC time buckets, URLs."""

from clickloom.functions.json import json_field, json_literal, strict_json_object
from clickloom.functions.urls import normalized_url, plain_url, referrer_host

__all__ = [
    "json_field",
    "json_literal",
    "normalized_url",
    "plain_url",
    "referrer_host",
    "strict_json_object",
]
