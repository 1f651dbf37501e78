"""Sentence patterns from well-known licence notices, and the matching rules built from them."""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """Matches ``license`` when a document contains ``sentences`` in order and close together."""

    license: str
    category: str
    sentences: tuple[str, ...]


_GRANT_PATTERN = (
    r"(?:(?:this|the|all|these|our) (?:\w+ ){1,3}(?:is|are) |(?:text|content|code) is )?"
    r"(?:licensed|released|distributed|published|provided|(?:made )?available) under "
    r"(?:the terms of )?(?:the |an? )?"
)
_VERSION_PATTERN = r"(?:version |v ?)?"


def _build_gnu_pattern(variant: str, abbreviation: str, version: str) -> str:
    name = f"(?:gnu {variant}general public license|(?:gnu )?{abbreviation})"
    return f"{name} ?{_VERSION_PATTERN}{version}(?: 0)?(?: only| or later)?"


def _build_creative_commons_pattern(short_suffix: str, long_suffix: str) -> str:
    name = f"(?:cc by{short_suffix}|creative commons attribution{long_suffix})"
    return rf"{name}(?: \d \d)?(?: international| unported| generic)?"


# Each licence's category and a regex for its normalised names (lower case, no punctuation).
# Ordered from most to least restrictive.
_LICENSE_NAMES = {
    "CC-BY-NC": (
        "non-commercial",
        _build_creative_commons_pattern(
            " nc(?: sa| nd)?", r" non ?commercial(?: \w+)?"
        ),
    ),
    "CC-BY-ND": (
        "no-derivatives",
        _build_creative_commons_pattern(" nd", " no ?deriv(?:ative)?s"),
    ),
    "AGPL-3.0": ("copyleft", _build_gnu_pattern("affero ", "agpl", "3")),
    "GPL-3.0": ("copyleft", _build_gnu_pattern("", "gpl", "3")),
    "GPL-2.0": ("copyleft", _build_gnu_pattern("", "gpl", "2")),
    "LGPL-3.0": ("copyleft", _build_gnu_pattern("lesser ", "lgpl", "3")),
    "LGPL-2.1": ("copyleft", _build_gnu_pattern("lesser ", "lgpl", "2 1")),
    "CC-BY-SA": ("copyleft", _build_creative_commons_pattern(" sa", " share ?alike")),
    "MPL-2.0": ("copyleft", f"(?:mozilla public license|mpl) {_VERSION_PATTERN}2 0"),
    "Apache-2.0": (
        "permissive",
        f"apache(?: software)?(?: license)? {_VERSION_PATTERN}2(?: 0)?",
    ),
    "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "CC-BY": ("permissive", _build_creative_commons_pattern("", "")),
    "CC0-1.0": (
        "public-domain",
        "(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?",
    ),
    "Unlicense": ("public-domain", "unlicense"),
}

_GNU_GRANT = (
    "you can redistribute it and or modify it under the terms of the gnu {}general public license"
    " as published by the free software foundation"
)

# Sentences from the standard licence texts. Each regex must match a whole normalised sentence.
_STANDARD_SENTENCES = {
    "spdx_tag": "spdx license identifier",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy .*",
    "mit_notice": "the above copyright notice and this permission notice shall be included .*",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any .*",
    "as_is": "(?:the|this) software is provided (?:by .* )?as is .*",
    "bsd_grant": "redistribution and use in source and binary forms with or without .*",
    "bsd_source": r"(?:\d )?redistributions of source code must retain the above copyright .*",
    "bsd_binary": r"(?:\d )?redistributions in binary form must reproduce the above copyright .*",
    "bsd_endorse": r"(?:\d )?neither the name of .* may be used to endorse or promote products .*",
    "gpl_grant": _GNU_GRANT.format(""),
    "lgpl_grant": _GNU_GRANT.format("lesser "),
    "agpl_grant": _GNU_GRANT.format("affero "),
    "version_2": "either version 2 of the license .*",
    "version_2_1": "either version 2 1 of the license .*",
    "version_3": "either version 3 of the license .*",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "reserved": r"(?:(?:copyright|c|\d{4}) (?:.* )?)?all rights reserved",
}

_STANDARD_TEXTS = {
    "AGPL-3.0": ("agpl_grant", "version_3"),
    "GPL-3.0": ("gpl_grant", "version_3"),
    "GPL-2.0": ("gpl_grant", "version_2"),
    "LGPL-3.0": ("lgpl_grant", "version_3"),
    "LGPL-2.1": ("lgpl_grant", "version_2_1"),
    "MPL-2.0": ("mpl",),
    "BSD-3-Clause": ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse"),
    "BSD-2-Clause": ("bsd_grant", "bsd_source", "bsd_binary", "as_is"),
    "MIT": ("mit_grant", "mit_notice"),
    "ISC": ("isc_grant", "as_is"),
    "Unlicense": ("unencumbered",),
}

SENTENCES = {
    **_STANDARD_SENTENCES,
    **{
        f"under_{spdx_id}": f"{_GRANT_PATTERN}{name_pattern}(?: license)?(?: the license)?"
        for spdx_id, (_, name_pattern) in _LICENSE_NAMES.items()
    },
    **{
        f"name_{spdx_id}": name_pattern
        for spdx_id, (_, name_pattern) in _LICENSE_NAMES.items()
    },
}

RULES = (
    *(
        LicenseRule(spdx_id, category, sentences)
        for spdx_id, (category, _) in _LICENSE_NAMES.items()
        for sentences in (
            _STANDARD_TEXTS.get(spdx_id),
            (f"under_{spdx_id}",),
            ("spdx_tag", f"name_{spdx_id}"),
        )
        if sentences
    ),
    LicenseRule("All-Rights-Reserved", "reserved", ("reserved",)),
)

# Prefilter: every rule has a sentence containing one of these, so texts with none can be skipped.
KEYWORDS = (
    "under",
    "spdx",
    "permission",
    "redistribut",
    "mozilla",
    "unencumbered",
    "reserved",
)
