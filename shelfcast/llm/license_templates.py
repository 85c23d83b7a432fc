"""License phrase and notice templates used by the license scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """Labeled license text. `verbatim` templates match word for word; others allow edits, rewrapping or truncation."""

    label: str
    text: str
    verbatim: bool = False


# The names of the four most common license families.
BASE_PHRASES = (
    Template("gpl", "GNU General Public License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("cc-by", "CC BY", verbatim=True),
    Template("mit", "MIT License", verbatim=True),
)

# Additional license names, usage restrictions and SPDX tags.
OTHER_PHRASES = (
    Template("agpl", "GNU Affero General Public License", verbatim=True),
    Template("lgpl", "GNU Lesser General Public License", verbatim=True),
    Template("gfdl", "GNU Free Documentation License", verbatim=True),
    Template("mpl", "Mozilla Public License", verbatim=True),
    Template("epl", "Eclipse Public License", verbatim=True),
    Template("cc-by", "Creative Commons Attribution", verbatim=True),
    Template("cc-by-nc", "CC BY-NC", verbatim=True),
    Template("cc-by-nd", "CC BY-ND", verbatim=True),
    Template("cc-by-sa", "CC BY-SA", verbatim=True),
    Template("cc0", "CC0 1.0", verbatim=True),
    Template("all-rights-reserved", "All rights reserved", verbatim=True),
    Template("apache", "SPDX-License-Identifier: Apache", verbatim=True),
    Template("bsd", "SPDX-License-Identifier: BSD", verbatim=True),
    Template("gpl", "SPDX-License-Identifier: GPL", verbatim=True),
    Template("mit", "SPDX-License-Identifier: MIT", verbatim=True),
)

# Grant clauses from standard license notices, which are often quoted without the license name.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)
