"""License name and standard notice templates used for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text to match. Some word insertions and deletions are allowed, except in phrases in [brackets]."""

    label: str
    text: str


# License names matched as exact phrases anywhere in a document.
NAME_PHRASES = (
    Template("mit", "[MIT License]"),
    Template("apache", "[Apache License]"),
    Template("gpl", "[General Public License]"),
)

# Short names, and the opening words of each license's published notice.
NOTICES = (
    Template("agpl", "[Affero General Public License]"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template("apache", "[SPDX-License-Identifier: Apache]"),
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template(
        "apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.[apache].org/licenses/LICENSE-2.0",
    ),
    Template("bsd", "[BSD License]"),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    Template("cc-by", "[CC BY 4.0]"),
    Template(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc0", "[CC0 1.0]"),
    Template("gpl", "[SPDX-License-Identifier: GPL]"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "[GNU General] Public License as published by the Free Software Foundation",
    ),
    Template("gpl-2.0", "[GNU General Public License, version 2]"),
    Template("gpl-3.0", "[GNU General Public License, version 3]"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template("lgpl", "[Lesser General Public License]"),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template("mpl", "[Mozilla Public License]"),
    Template(
        "unlicense",
        "This is free and [unencumbered] software released into the public domain.",
    ),
)

TEMPLATES = NAME_PHRASES + NOTICES
