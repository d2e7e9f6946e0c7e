"""Default name and notice templates for the license scanner, mapped to their labels."""

# Names of the three most common licenses.
COMMON_NAMES = {
    "MIT License": "mit",
    "Apache License": "apache",
    "General Public License": "gpl",
}

# Names and identifiers of other licenses and terms of use.
OTHER_NAMES = {
    "Lesser General Public License": "lgpl",
    "Affero General Public License": "agpl",
    "Mozilla Public License": "mpl",
    "Eclipse Public License": "epl",
    "BSD License": "bsd",
    "ISC License": "isc",
    "Boost Software License": "boost",
    "GNU Free Documentation License": "gfdl",
    "CC0 1.0": "cc0",
    "CC BY 3.0": "cc-by",
    "CC BY 4.0": "cc-by",
    "Creative Commons Attribution 4.0": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: Apache": "apache",
    "SPDX-License-Identifier: GPL": "gpl",
    "SPDX-License-Identifier: LGPL": "lgpl",
    "SPDX-License-Identifier: AGPL": "agpl",
    "SPDX-License-Identifier: MPL": "mpl",
    "SPDX-License-Identifier: BSD": "bsd",
    "All rights reserved": "rights-reserved",
}

NAMES = COMMON_NAMES | OTHER_NAMES

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    {0} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."""

# Grant clauses of the standard notices, as published by the license stewards.
NOTICES = {
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the
    Software.""": "mit",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
    required by applicable law or agreed to in writing, software distributed under the License is distributed on an
    "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.""": "apache",
    _GNU_NOTICE.format("General Public License"): "gpl",
    _GNU_NOTICE.format("Lesser General Public License"): "lgpl",
    _GNU_NOTICE.format("Affero General Public License"): "agpl",
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.""": "bsd",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""": "isc",
    """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""": "mpl",
    """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
    purpose, commercial or non-commercial, and by any means.""": "unlicense",
}
