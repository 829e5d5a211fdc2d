"""Default templates for license scanning, written in SPDX License List markup.

``<<beginOptional>> ... <<endOptional>>`` marks optional text. ``<<var;name="...";match="...">>`` marks replaceable
text, matching either any ``words{min,max}`` or one of several alternatives separated by ``|``. Case and punctuation
are ignored. The wording comes from each license's published text and notices.
"""

from typing import NamedTuple

# Confidence that a text is under the license, by match type.
MENTION, NOTICE, FULL_TEXT = 0.5, 0.9, 1.0


class Template(NamedTuple):
    label: str
    score: float
    markup: str


def optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def replaceable(name: str, match: str) -> str:
    return f'<<var;name="{name}";match="{match}">>'


MENTIONS = (
    Template("gpl", MENTION, "GNU General Public License"),
    Template("apache", MENTION, "Apache License"),
    Template("cc-by", MENTION, "CC BY"),
    Template("mit", MENTION, "MIT License"),
)

_LICENSED_UNDER = f"""{replaceable("verb", "licensed|released|distributed|published|available|provided")} under
    {optional("the terms of")} {optional(replaceable("article", "the|a|an"))}"""
_VERSION = optional(replaceable("version", "version|v"))
_COPYRIGHT = optional(f"Copyright {replaceable('copyright', 'words{1,30}')}")
_HOLDER = replaceable("holder", "words{1,12}")

_MIT = f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice {optional("(including the next paragraph)")} shall be included
    in all copies or substantial portions of the Software.
    The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
    warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall {_HOLDER} be
    liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from,
    out of or in connection with the Software or the use or other dealings in the Software."""

_ISC = f"""{_COPYRIGHT} Permission to use, copy, modify, and{optional("/or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
    all copies.
    The software is provided "as is" and {_HOLDER} disclaims all warranties with regard to this software including all
    implied warranties of merchantability and fitness. In no event shall {_HOLDER} be liable for any special, direct,
    indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in
    an action of contract, negligence or other tortious action, arising out of or in connection with the use or
    performance of this software."""

_BSD_CONDITIONS = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:
    {optional("1.")} Redistributions of source code must retain the above copyright notice, this list of conditions and
    the following disclaimer.
    {optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = f"""{optional("3.")} Neither the name of {_HOLDER} nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"""This software is provided by {_HOLDER} "as is" and any express or implied warranties, including,
    but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.
    In no event shall {_HOLDER} be liable for any direct, indirect, incidental, special, exemplary, or consequential
    damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits;
    or business interruption) however caused and on any theory of liability, whether in contract, strict liability, or
    tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage."""

_APACHE_TERMS = (
    '(the "License"); you may not use this file except in compliance with the License.'
)

_GNU_LICENSES = {
    "gpl-2.0": ("General", "2"),
    "gpl-3.0": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3.0": ("Lesser General", "3"),
    "agpl-3.0": ("Affero General", "3"),
}

_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives|Attribution-NoDerivs",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives|Attribution-NonCommercial-NoDerivs",
}


def _build_gnu_notice(license_type: str, version: str) -> str:
    publisher = optional(
        f"as published by the Free Software Foundation, {optional('either')}"
    )
    return (
        f"under {optional('the terms of')} the GNU {license_type} Public License {publisher} "
        + replaceable("version", f"version {version}|v {version}|v{version}")
    )


def _build_creative_commons_notice(terms: str, version: str) -> str:
    names = [
        f"CC {terms}",
        *(
            f"Creative Commons {name}"
            for name in _CREATIVE_COMMONS_TERMS[terms].split("|")
        ),
    ]
    return f"{_LICENSED_UNDER} {replaceable('name', '|'.join(names))} {optional('License')} {_VERSION} {version}"


TEMPLATES = (
    *MENTIONS,
    Template("mit", FULL_TEXT, _MIT),
    Template("isc", FULL_TEXT, _ISC),
    Template("bsd-2-clause", FULL_TEXT, f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-clause",
        FULL_TEXT,
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    Template("mit", NOTICE, f"{_LICENSED_UNDER} MIT License"),
    Template(
        "apache-2.0",
        NOTICE,
        f"{_LICENSED_UNDER} Apache License, {_VERSION} 2.0 {optional(_APACHE_TERMS)}",
    ),
    Template(
        "mpl-2.0",
        NOTICE,
        f"is subject to the terms of the Mozilla Public License, {_VERSION} 2.0",
    ),
    Template(
        "unlicense",
        NOTICE,
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "cc0-1.0",
        NOTICE,
        f"{_LICENSED_UNDER} {optional('Creative Commons')} CC0 1.0 {optional('Universal')}",
    ),
    Template("all-rights-reserved", NOTICE, f"{_COPYRIGHT} All rights reserved."),
    *(
        Template(label, NOTICE, _build_gnu_notice(*license))
        for label, license in _GNU_LICENSES.items()
    ),
    *(
        Template(
            f"cc-{terms}-{version}",
            NOTICE,
            _build_creative_commons_notice(terms, version),
        )
        for terms in _CREATIVE_COMMONS_TERMS
        for version in ("3.0", "4.0")
    ),
)
