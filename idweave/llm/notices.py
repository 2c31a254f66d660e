"""Wording of the common public licences: names with their versions, file headers and permission texts.

Several licences share most of their words.  So a notice also lists the phrases
that tell it from its relatives, such as the version or "Lesser".
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A licence text.  Of each group in ``telling`` one phrase must stand in the block word by word, and none of ``barred``."""
    label: str
    wording: str
    telling: tuple[tuple[str, ...], ...] = ()
    barred: tuple[str, ...] = ()


# Label, names and versions of licences that are told apart by version.
VERSIONED = [
    ("apache", ("apache license", "apache"), ("1.1", "2.0")),
    ("gpl", ("gnu general public license", "gpl"), ("2", "3")),
    ("lgpl", ("gnu lesser general public license", "lgpl"), ("2.1", "3")),
    ("agpl", ("gnu affero general public license", "agpl"), ("3",)),
    ("mpl", ("mozilla public license", "mpl"), ("1.1", "2.0")),
]
# What a Creative Commons licence may add to "attribution", as initials and in full.
CC_TERMS = [("", ""), (" sa", " sharealike"), (" nc", " noncommercial"), (" nd", " noderivatives"),
            (" nc sa", " noncommercial sharealike"), (" nc nd", " noncommercial noderivatives")]
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

MIT = """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the rights to use
copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the
software is furnished to do so subject to the following conditions"""
BSD = """redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met"""
BSD_CONDITIONS = BSD + """ redistributions of source code must retain the above copyright notice this list of conditions and
the following disclaimer redistributions in binary form must reproduce the above copyright notice this list of conditions and
the following disclaimer in the documentation and or other materials provided with the distribution"""
BSD_NAMES = """ neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission"""
ISC = """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
provided that the above copyright notice and this permission notice appear in all copies"""
BOOST = """permission is hereby granted free of charge to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the
software and to prepare derivative works of the software"""
ZLIB = """permission is granted to anyone to use this software for any purpose including commercial applications and to alter
it and redistribute it freely subject to the following restrictions"""
UNLICENSE = """this is free and unencumbered software released into the public domain anyone is free to copy modify publish
use compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial or
non commercial and by any means"""
GNU_HEADER = """this program is free software you can redistribute it and or modify it under the terms of the {name} as
published by the free software foundation either version {version} of the license or at your option any later version"""


def version_notices(label: str, name: str, version: str) -> Notice:
    """A licence named with its version, as in "GPL version 3", "GPL-3", "GPL v3", "GPLv3" or "version 3 of the GPL"."""
    digits = version.replace(".", " ")
    forms = (f"{name} {digits}", f"{name} version {digits}", f"{name} v {digits}", f"{name} v{digits}",
             f"version {digits} of the {name}")
    return Notice(label, f"{name} {digits}", (forms,))


def common_notices() -> Iterator[Notice]:
    for family, names, versions in VERSIONED:
        for version in versions:
            label = f"{family}-{version if '.' in version else version + '.0'}"
            for name in names:
                yield version_notices(label, name, version)
            if names[0].startswith("gnu"):
                digits = version.replace(".", " ")
                yield Notice(label, GNU_HEADER.format(name=names[0], version=digits),
                             ((names[0],), (f"version {digits} of the license", f"version {digits} or")))
    for initials, terms in CC_TERMS:
        for version in CC_VERSIONS:
            label = f"cc-by{initials}-{version}".replace(" ", "-")
            yield version_notices(label, f"cc by{initials}", version)
            yield version_notices(label, f"attribution{terms}", version)
    yield Notice("mit", MIT, (("any person obtaining a copy",),))
    yield Notice("bsd", BSD, (("redistribution and use in source and binary forms",),))
    yield Notice("bsd-2-clause", BSD_CONDITIONS, (("redistributions in binary form",),), ("endorse or promote",))
    yield Notice("bsd-3-clause", BSD_CONDITIONS + BSD_NAMES, (("endorse or promote",),))
    yield Notice("isc", ISC, (("with or without fee",),))
    yield Notice("boost-1.0", BOOST, (("any person or organization obtaining a copy",),))
    yield Notice("zlib", ZLIB, (("permission is granted to anyone",),))
    yield Notice("unlicense", UNLICENSE, (("free and unencumbered software",),))


NOTICES = tuple(common_notices())
