"""Templates for common license texts and notices, in the syntax defined by ``licenses``.

Labels are lowercase SPDX identifiers wherever the text identifies a specific license.
"""

from __future__ import annotations

from sensorlake.llm.licenses import Template

# Phrases that indicate a license family, regardless of context.
KEY_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

_LICENSE = "{license|licence}"
_LICENSED_UNDER = (
    "{licensed|licenced|released|distributed|available} under [the terms of] [the|a|an]"
)
_HOLDER = "<holder:1-12>"

_MIT = f"""
    [MIT {_LICENSE} [(MIT)]] [Copyright <year and holder:1-16>]
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice [(including the next paragraph)] shall be
    included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {{NONINFRINGEMENT|NON-INFRINGEMENT}}. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = f"""
    Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} {{DISCLAIMS|DISCLAIM}} ALL WARRANTIES WITH REGARD
    TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
    SHALL {_HOLDER} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
    DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <number:0-1> Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    <number:0-1> Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_NO_ENDORSEMENT = f"""
    <number:0-1> Neither the name of {_HOLDER} nor the names of [its] contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY {{EXPRESS|EXPRESSED}} OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
    FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
    TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
    LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_NOTICE = f"""
    {_LICENSED_UNDER} Apache [Software] [{_LICENSE}], {{[Version] 2.0|v2.0}} [(the "License"); you may not
    use this file except in compliance with the License.]
"""
_MOZILLA_NOTICE = f"""
    {{Source Code Form is subject to the terms of the|{_LICENSED_UNDER}}} Mozilla Public {_LICENSE},
    [v.|version] 2.0
"""


def _expand_quote_variants(pattern: str) -> str:
    """Also match curly quotes, which are non-ASCII and so tokenize as part of adjacent words."""
    for phrase in ("Software", "License", "AS IS"):
        pattern = pattern.replace(f'"{phrase}"', f"{{{phrase}|“{phrase}”}}")
    return pattern


def _gnu_notice(label: str, variant: str, version: str) -> Template:
    name = f"[GNU] {variant} General Public {_LICENSE}"
    return Template(
        label,
        f"""{{{_LICENSED_UNDER}|redistribute it and/or modify it under the terms of the}} {name}
        [as published by the Free Software Foundation],
        {{[either] version {version}|v{version}}}""",
    )


def _creative_commons(code: str, terms: str) -> list[Template]:
    name = f"{{CC {code}|Creative Commons {terms}}}"
    return [
        Template(f"cc-{code}-{version}", f"[{_LICENSED_UNDER}] {name} {version}")
        for version in ("2.0", "3.0", "4.0")
    ]


_NC = "{NonCommercial|Non-Commercial}"
_SA = "{ShareAlike|Share-Alike}"
_ND = "{NoDerivatives|NoDerivs|No Derivatives}"

_TEXT_TEMPLATES = (
    Template("mit", _MIT),
    Template("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template("isc", _ISC),
    Template("isc", f"{_LICENSED_UNDER} ISC {_LICENSE}"),
    Template("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-2-clause", f"{_LICENSED_UNDER} {{BSD 2-Clause|2-Clause BSD}} {_LICENSE}"
    ),
    Template("bsd-3-clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", f"{_LICENSED_UNDER} {{BSD 3-Clause|3-Clause BSD}} {_LICENSE}"
    ),
    Template("apache-2.0", _APACHE_NOTICE),
    Template("mpl-2.0", _MOZILLA_NOTICE),
    _gnu_notice("gpl-2.0", "", "2"),
    _gnu_notice("gpl-3.0", "", "3"),
    _gnu_notice("lgpl-2.1", "Lesser", "2.1"),
    _gnu_notice("lgpl-3.0", "Lesser", "3"),
    _gnu_notice("agpl-3.0", "Affero", "3"),
    Template(
        "unlicense", "free and unencumbered software released into the public domain"
    ),
    Template(
        "cc0-1.0",
        f"[{_LICENSED_UNDER}] {{CC0|Creative Commons Zero}} {{1.0|v1.0}} [Universal]",
    ),
    *_creative_commons("by", "Attribution"),
    *_creative_commons("by-sa", f"Attribution-{_SA}"),
    *_creative_commons("by-nd", f"Attribution-{_ND}"),
    *_creative_commons("by-nc", f"Attribution-{_NC}"),
    *_creative_commons("by-nc-sa", f"Attribution-{_NC}-{_SA}"),
    *_creative_commons("by-nc-nd", f"Attribution-{_NC}-{_ND}"),
)

LICENSES = (
    *(
        Template(label, _expand_quote_variants(pattern))
        for label, pattern in _TEXT_TEMPLATES
    ),
    *(
        Template(label, f"SPDX-License-Identifier: {label}")
        for label in dict(_TEXT_TEMPLATES)
    ),
)
