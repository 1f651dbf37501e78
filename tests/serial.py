"""Record-at-a-time reference implementations of the business rules, used to verify the Spark jobs."""

import json
import math
import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from stowline.plans.storage.payloads import DEFAULT_LABELS, METRIC_KEYS, PAYLOAD_KEYS

MALFORMED = object()


def load(text, **options):
    """Parse strict JSON, returning ``MALFORMED`` for invalid input."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, **options)
    except (TypeError, ValueError):
        return MALFORMED


def pieces(text):
    """Return the raw text of the top-level keys and values in a valid JSON object or array."""
    decoder = json.JSONDecoder()
    separator = re.compile(r"[\s,:]*")
    content = text.strip()[1:-1]
    fragments = []
    pos = 0
    while (pos := separator.match(content, pos).end()) < len(content):
        _, end = decoder.raw_decode(content, pos)
        fragments.append(content[pos:end])
        pos = end
    return fragments


def members(text):
    if not isinstance(load(text), dict):
        return None
    fragments = pieces(text)
    return dict(zip(map(json.loads, fragments[::2]), fragments[1::2]))


def elements(text):
    return pieces(text) if isinstance(load(text), list) else None


def texts(payload):
    raw_fields = members(payload)
    if raw_fields is None:
        return None
    return {
        k: json.loads(v) if v[0] == '"' or v == "null" else v
        for k, v in raw_fields.items()
    }


def decode(payload):
    """Parse a storage record payload and return ``(bad_field, fields)``."""
    raw_fields = texts(payload)
    null_fields = dict.fromkeys(map(str.lower, PAYLOAD_KEYS))
    if raw_fields is None:
        return "payload", null_fields
    fields = {}
    for key in PAYLOAD_KEYS:
        value = raw_fields.get(key)
        if (
            value is not None
            and key in DEFAULT_LABELS
            and value not in DEFAULT_LABELS[key]
        ):
            return key, null_fields
        if value is not None and key in METRIC_KEYS:
            numeric_match = re.fullmatch(
                r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", value, re.A | re.I
            )
            if not numeric_match or not math.isfinite(value := float(value)):
                return key, null_fields
        fields[key.lower()] = value
    return None, fields


def to_bytes(size):
    if size is None or not re.fullmatch(r"\d+([.eE]\d+)?", size, re.A):
        return None
    return float(size) * 2**30 if math.isfinite(float(size) * 2**30) else None


def validate_storage_record(payload, excluded_name, active_counts):
    """Return ``(rule, message, fields)`` for the first failed rule, or ``(None, None, fields)``."""
    bad_field, fields = decode(payload)
    capacity = fields["capacity_gb"]
    used = fields["used_gb"]
    key = fields["organization_id"], fields["identifier"]

    def has_valid_format(size):
        return size is None or re.fullmatch(r"\d+(.\d+)?", size, re.A | re.S)

    checks = [
        ("A0", bad_field, f"Invalid value for {bad_field}"),
        ("A1", None in (key[1], capacity), "Mandatory fields not filled."),
        ("A2", key[0] is None, 'Organization id missing."}'),
        (
            "A3",
            active_counts[key] and key[1] != (excluded_name or ""),
            "Identifier(s) already present in warehouse.",
        ),
        ("A4", not has_valid_format(capacity), "Capacity must numeric. "),
        ("A5", not has_valid_format(used), "Used must be numeric. "),
        ("A6", to_bytes(capacity) is None, "Invalid value for capacity_gb"),
        (
            "A6",
            used is not None and to_bytes(used) is None,
            "Invalid value for used_gb",
        ),
    ]
    violations = ((rule, message, fields) for rule, failed, message in checks if failed)
    return next(violations, (None, None, fields))


def count_active_records_by_key(inventory):
    return Counter(
        (row["organization_id"], row["identifier"])
        for row in inventory
        if row["deleted"] is False and row["is_duplicate_of"] is None
        if None not in (row["organization_id"], row["identifier"])
    )


def deduplicate_and_sort_requests(requests):
    return sorted({row["request_id"]: row for row in requests}.items())


def ingest(requests, inventory):
    """Map each request ID to its failed ``rule``, ``message`` and decoded fields."""
    active_counts = count_active_records_by_key(inventory)
    outcomes = {}
    for request_id, request in deduplicate_and_sort_requests(requests):
        rule, message, fields = validate_storage_record(
            request["payload"], request["excluded_name"], active_counts
        )
        active_counts[fields["organization_id"], fields["identifier"]] += rule is None
        outcomes[request_id] = {"rule": rule, "message": message, **fields}
    return outcomes


def merge_split(requests, inventory):
    """Map each request ID to its failed ``rule``, conflicting ``identifiers``, parents and children."""
    initial_counts = count_active_records_by_key(inventory)
    active_counts = count_active_records_by_key(inventory)
    outcomes = {}
    for request_id, request in deduplicate_and_sort_requests(requests):
        action = request["storage_action"]
        parents = request["parent_ids"] or []
        excluded_name, children = request["excluded_name"] or "", []
        for element in elements(request["child_array"]) or []:
            raw_fields = texts(element) or {}
            key = raw_fields.get("organization_id"), raw_fields.get("identifier")
            rule, _, fields = validate_storage_record(
                element, excluded_name, active_counts
            )
            key_counts = initial_counts[key], active_counts[key] - initial_counts[key]
            children.append(
                {**fields, "name": key, "rule": rule, "holders": key_counts}
            )
        identifier_counts = Counter(
            child["name"][1] for child in children if child["name"][1] is not None
        )
        first_org_id = children[0]["name"][0] if children else None
        conflicts = {
            "V6": sorted(
                identifier
                for identifier, count in identifier_counts.items()
                if count > 1
            ),
            "V7": sorted(
                n
                for n in identifier_counts
                if n != excluded_name
                for _ in range(active_counts[first_org_id, n])
            ),
        }
        checks = {
            "V1": action not in ("merge", "split"),
            "V2": not parents,
            "V3": not children,
            "V4": action == "merge" and len(parents) == 1,
            "V5": action == "split" and len(children) == 1,
            **conflicts,
            "V8": any(child["rule"] for child in children),
        }
        rule = next((rule for rule, failed in checks.items() if failed), None)
        if rule is None:
            active_counts.update(child["name"] for child in children)
        outcomes[request_id] = {
            "rule": rule,
            "action": action,
            "exempt": excluded_name,
            "identifiers": ",".join(conflicts[rule]) if rule in conflicts else None,
            "parents": sorted(set(parents) - {None}),
            "children": children,
        }
    return outcomes


def get_typed_field(body, key, data_type):
    """Return a backup entry field as the given Spark type, or ``None`` if missing or incompatible."""
    value = body.get(key)
    if data_type in ("string", "boolean"):
        return (
            value if isinstance(value, str if data_type == "string" else bool) else None
        )
    if not isinstance(value, Decimal) or value != value.to_integral_value():
        return None
    if data_type == "timestamp_ntz":
        try:
            return datetime(1970, 1, 1) + timedelta(milliseconds=int(value))
        except OverflowError:
            return None
    limit = 2**31 if data_type == "int" else 2**63
    return int(value) if -limit <= value < limit else None


def restore(entries, organizations, users, roles):
    """Map each old user ID to its ``outcome`` and, if restored, ``key``, ``role`` and ``settings``."""
    bodies = {
        (row["dataset"], row["old_id"]): load(
            row["body"], parse_int=Decimal, parse_float=Decimal
        )
        for row in entries
    }
    valid_bodies = {
        entry_key: body for entry_key, body in bodies.items() if isinstance(body, dict)
    }
    local_org_ids = {
        o["orgid"]: o["id"] for o in sorted(organizations, key=lambda o: -o["id"])
    }
    local_org_ids.pop(None, None)
    accounts = {(user["email"], user["organization_id"]) for user in users}
    known_roles = {
        (role["organization_id"], role["name"]): (role["description"], role["id"], None)
        for role in sorted(roles, key=lambda role: -role["id"])
    }
    results = {}
    for old_id in sorted(old_id for dataset, old_id in bodies if dataset == "users"):
        body = valid_bodies.get(("users", old_id))
        email, orgid = (
            get_typed_field(body or {}, key, "string") for key in ("email", "orgid")
        )
        result = {
            "body": body,
            "email": email,
            "orgid": orgid,
            "organization_id": local_org_ids.get(orgid),
        }
        results[old_id] = result | {"key": None, "role": None, "settings": {}}
        result = results[old_id]
        if body is None:
            result["outcome"] = "unreadable"
        elif orgid not in local_org_ids:
            result["outcome"] = "organization_missing"
        elif email is not None and (email, local_org_ids[orgid]) in accounts:
            result["outcome"] = "already_present"
        else:
            result["outcome"] = "restored"
            accounts.add((email, local_org_ids[orgid]))
            result["key"] = valid_bodies.get(("keys", old_id))
            groups = valid_bodies.get(("settings", old_id), {})
            result["settings"] = {
                g: value for g, value in groups.items() if isinstance(value, dict)
            }
            role = valid_bodies.get(("roles", old_id), {})
            name, description, role_orgid = (
                get_typed_field(role, key, "string")
                for key in ("name", "description", "orgid")
            )
            if role_orgid in local_org_ids:
                if name is None or (local_org_ids[role_orgid], name) not in known_roles:
                    known_roles[local_org_ids[role_orgid], name] = (
                        description,
                        None,
                        old_id,
                    )
                result["role"] = (
                    local_org_ids[role_orgid],
                    name,
                    *known_roles[local_org_ids[role_orgid], name],
                )
    return results
