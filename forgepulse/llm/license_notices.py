"""License scan templates: names and standard notices of common public licenses, keyed by SPDX identifier."""

from __future__ import annotations


def _gnu_notices(code: str, title: str, version: str) -> tuple[str, ...]:
    return (
        f"SPDX-License-Identifier: {code}-{float(version)}",
        f"GNU {code} v{version}",
        f"GNU {code} version {version}",
        f"under the {code}v{version}",
        f"GNU {title} Public License v{version}",
        f"GNU {title} Public License, version {version}",
        f"under the terms of the GNU {title} Public License as published by the Free Software Foundation, "
        f"either version {version} of the License, or (at your option) any later version",
    )


def _creative_commons_notices(code: str, title: str) -> tuple[str, ...]:
    return (
        f"CC {code} 4.0",
        f"Creative Commons {title} 4.0",
        f"creativecommons.org/licenses/{code}/4.0",
    )


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met"
)

NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "opensource.org/licenses/MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache License v2",
        "Apache 2.0 License",
        "SPDX-License-Identifier: Apache-2.0",
        "apache.org/licenses/LICENSE-2.0",
    ),
    "LicenseRef-BSD": (_BSD_CONDITIONS,),
    "BSD-2-Clause": (
        "BSD 2-Clause",
        "2-Clause BSD",
        "Simplified BSD License",
        # The full text differs from longer BSD variants only in that the disclaimer follows the second clause.
        "with the distribution. THIS SOFTWARE IS PROVIDED",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause",
        "3-Clause BSD",
        "New BSD License",
        "nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission",
    ),
    "ISC": (
        "under the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies",
    ),
    "MPL-2.0": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "GPL-2.0": _gnu_notices("GPL", "General", "2"),
    "GPL-3.0": _gnu_notices("GPL", "General", "3"),
    "LGPL-2.1": _gnu_notices("LGPL", "Lesser General", "2.1"),
    "LGPL-3.0": _gnu_notices("LGPL", "Lesser General", "3"),
    "AGPL-3.0": _gnu_notices("AGPL", "Affero General", "3"),
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": ("CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"),
    "Unlicense": (
        "SPDX-License-Identifier: Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    "LicenseRef-AllRightsReserved": ("All rights reserved",),
}
