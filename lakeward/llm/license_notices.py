"""Sentences of the standard license notices, as lower-case words parted by single blanks.

Each one is specific to its license. Where a longer sentence names a version or a stricter
license, it contains the shorter one, so that only the longer counts.
"""

from __future__ import annotations

_FREE = "is free software you can redistribute it and or modify it under the terms of the"
_FSF = "as published by the free software foundation"

NOTICES = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "permission is hereby granted free of charge",
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "the above copyright notice and this permission notice including the next paragraph shall be included in all copies",
    ],
    "mit-0": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
              "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
              "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so "
              "the software is provided as is"],
    "x11": ["except as contained in this notice the name of the x consortium shall not be used in advertising"],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "0bsd": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "hpnd": [
        "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted",
        "permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee",
    ],
    "bsd": [
        "redistribution and use in source and binary forms",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer",
        "use of this source code is governed by a bsd style license",
    ],
    "bsd-3-clause": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
        "neither the name of the university nor the names of its contributors may be used to endorse or promote products",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        "nor the names of other contributors may be used to endorse or promote products derived from this software",
    ],
    "bsd-3-clause-clear": ["no express or implied licenses to any party s patent rights are granted by this license"],
    "bsd-4-clause": [
        "all advertising materials mentioning features or use of this software must display the following acknowledgement",
        "all advertising materials mentioning features or use of this software must display the following acknowledgment",
    ],
    "gpl": [
        "this program is free software", f"this program {_FREE} gnu general public license",
        "you should have received a copy of the gnu general public license",
        "the gnu general public license is a free copyleft license for software and other kinds of works",
        "the gnu general public license does not permit incorporating your program into proprietary programs",
    ],
    "gpl-1.0": [f"gnu general public license {_FSF} either version 1",
                "gnu general public license version 1 february 1989"],
    "gpl-2.0": [
        f"gnu general public license {_FSF} either version 2", f"gnu general public license {_FSF} version 2",
        f"gnu general public license version 2 {_FSF}", "gnu general public license version 2 june 1991",
        "the licenses for most software are designed to take away your freedom to share and change it",
    ],
    "gpl-3.0": [
        f"gnu general public license {_FSF} either version 3", f"gnu general public license {_FSF} version 3",
        f"gnu general public license version 3 {_FSF}", "gnu general public license version 3 29 june 2007",
        "the licenses for most software and other practical works are designed to take away your freedom to share and change the works",
    ],
    "lgpl": [
        "this library is free software", f"this library {_FREE} gnu lesser general public license",
        f"this library {_FREE} gnu library general public license", f"this program {_FREE} gnu lesser general public license",
        "you should have received a copy of the gnu lesser general public license",
        "you should have received a copy of the gnu library general public license",
    ],
    "lgpl-2.0": [f"gnu library general public license {_FSF} either version 2",
                 "gnu library general public license version 2 june 1991"],
    "lgpl-2.1": [
        f"gnu lesser general public license {_FSF} either version 2 1", f"gnu lesser general public license {_FSF} version 2 1",
        "gnu lesser general public license version 2 1 february 1999",
        "this is the first released version of the lesser gpl",
    ],
    "lgpl-3.0": [
        f"gnu lesser general public license {_FSF} either version 3", f"gnu lesser general public license {_FSF} version 3",
        "gnu lesser general public license version 3 29 june 2007",
        "this version of the gnu lesser general public license incorporates the terms and conditions of version 3",
    ],
    "agpl": [
        f"this program {_FREE} gnu affero general public license",
        "you should have received a copy of the gnu affero general public license",
    ],
    "agpl-3.0": [
        f"gnu affero general public license {_FSF} either version 3", f"gnu affero general public license {_FSF} version 3",
        "gnu affero general public license version 3 19 november 2007",
        "specifically designed to ensure cooperation with the community in the case of network server software",
    ],
    "gfdl": [
        "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",
        "a copy of the license is included in the section entitled gnu free documentation license",
        "with no invariant sections no front cover texts and no back cover texts",
    ],
    "apache-2.0": [
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "http www apache org licenses license 2 0", "https www apache org licenses license 2 0",
        "apache license version 2 0 january 2004",
        "licenses this file to you under the apache license version 2 0",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license",
    ],
    "apache-1.1": ["this product includes software developed by the apache software foundation"],
    "apache-1.0": ["this product includes software developed by the apache group for use in the apache http server project"],
    "mpl-2.0": [
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "if a copy of the mpl was not distributed with this file you can obtain one at",
        "this source code form is incompatible with secondary licenses",
    ],
    "mpl-1.1": ["the contents of this file are subject to the mozilla public license version 1 1"],
    "mpl-1.0": ["the contents of this file are subject to the mozilla public license version 1 0"],
    "npl-1.1": ["the contents of this file are subject to the netscape public license version 1 1"],
    "epl-1.0": [
        "the accompanying program is provided under the terms of this eclipse public license",
        "made available under the terms of the eclipse public license v1 0",
    ],
    "epl-2.0": [
        "made available under the terms of the eclipse public license 2 0",
        "made available under the terms of the eclipse public license v 2 0",
        "made available under the terms of the eclipse public license v2 0",
    ],
    "edl-1.0": ["made available under the terms of the eclipse distribution license v1 0",
                "made available under the terms of the eclipse distribution license v 1 0"],
    "cpl-1.0": ["the accompanying program is provided under the terms of this common public license"],
    "ipl-1.0": ["the accompanying program is provided under the terms of this ibm public license"],
    "cddl": [
        "the contents of this file are subject to the terms of the common development and distribution license",
        "when distributing covered code include this cddl header in each file",
    ],
    "eupl": [
        "this european union public licence the eupl applies to the work",
        "you may not use this work except in compliance with the licence",
    ],
    "osl-3.0": ["licensed under the open software license version 3 0"],
    "afl-3.0": ["licensed under the academic free license version 3 0"],
    "artistic-1.0": [
        "the intent of this document is to state the conditions under which a package may be copied",
        "you may make and give away verbatim copies of the source form of the standard version of this package without restriction",
    ],
    "artistic-2.0": ["this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"],
    "perl": ["this library is free software you can redistribute it and or modify it under the same terms as perl itself",
             "this program is free software you can redistribute it and or modify it under the same terms as perl itself",
             "you can redistribute it and or modify it under the same terms as perl itself"],
    "bsl-1.0": [
        "distributed under the boost software license version 1 0",
        "boost software license version 1 0 august 17th 2003",
        "obtaining a copy of the software and accompanying documentation covered by this license",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    ],
    "busl-1.1": ["the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"],
    "lppl": ["this work may be distributed and or modified under the conditions of the latex project public license",
             "this work has the lppl maintenance status"],
    "ofl-1.1": [
        "this font software is licensed under the sil open font license version 1 1",
        "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects",
        "the fonts including any derivative works can be bundled embedded redistributed and or sold with any software",
    ],
    "odbl-1.0": ["is made available under the open database license",
                 "any rights in individual contents of the database are licensed under the database contents license"],
    "pddl-1.0": ["is made available under the public domain dedication and license"],
    "odc-by-1.0": ["is made available under the open data commons attribution license"],
    "cc-by": ["this work is licensed under a creative commons attribution", "creativecommons org licenses by"],
    "cc-by-sa": ["this work is licensed under a creative commons attribution sharealike",
                 "this work is licensed under a creative commons attribution share alike", "creativecommons org licenses by sa"],
    "cc-by-nc": ["this work is licensed under a creative commons attribution noncommercial",
                 "this work is licensed under a creative commons attribution non commercial", "creativecommons org licenses by nc"],
    "cc-by-nd": ["this work is licensed under a creative commons attribution noderivatives",
                 "this work is licensed under a creative commons attribution noderivs", "creativecommons org licenses by nd"],
    "cc-by-nc-sa": ["this work is licensed under a creative commons attribution noncommercial sharealike",
                    "this work is licensed under a creative commons attribution noncommercial share alike",
                    "creativecommons org licenses by nc sa"],
    "cc-by-nc-nd": ["this work is licensed under a creative commons attribution noncommercial noderivatives",
                    "this work is licensed under a creative commons attribution noncommercial noderivs",
                    "creativecommons org licenses by nc nd"],
    "cc0-1.0": ["creativecommons org publicdomain zero 1 0",
                "has waived all copyright and related or neighboring rights to this work",
                "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain"],
    "unlicense": [
        "this is free and unencumbered software released into the public domain",
        "anyone is free to copy modify publish use compile sell or distribute this software",
        "we make this dedication for the benefit of the public at large and to the detriment of our heirs and successors",
    ],
    "public-domain": ["this file is in the public domain", "this code is in the public domain", "this software is in the public domain",
                      "the author disclaims copyright to this source code", "i hereby place this code in the public domain"],
    "blessing": ["may you do good and not evil may you find forgiveness for yourself and forgive others"],
    "wtfpl": ["do what the fuck you want to public license", "you just do what the fuck you want to"],
    "zlib": [
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages",
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely",
        "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
        "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
        "this notice may not be removed or altered from any source distribution",
    ],
    "libpng": ["the png reference library is supplied as is"],
    "ijg": ["this software is based in part on the work of the independent jpeg group"],
    "ftl": ["portions of this software are copyright the freetype project"],
    "curl": ["permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that "
             "the above copyright notice and this permission notice appear in all copies the software is provided as is without warranty of any kind express or implied"],
    "postgresql": ["permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"],
    "python": ["this license agreement is between the python software foundation psf and the individual or organization",
               "psf hereby grants licensee a nonexclusive royalty free world wide license"],
    "ncsa": ["to deal with the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell",
             "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimers"],
    "w3c": ["by obtaining using and or copying this work you the licensee agree that you have read understood and will comply"],
    "openssl": ["this product includes software developed by the openssl project for use in the openssl toolkit"],
    "ssleay": ["this product includes cryptographic software written by eric young"],
    "php": ["this source file is subject to version 3 01 of the php license", "this source file is subject to version 3 0 of the php license",
            "this product includes php software freely available from"],
    "ruby": ["you can redistribute it and or modify it under either the terms of the 2 clause bsdl"],
    "json": ["the software shall be used for good not evil"],
    "beerware": ["if we meet some day and you think this stuff is worth it you can buy me a beer in return"],
    "unicode": ["permission is hereby granted free of charge to any person obtaining a copy of the unicode data files"],
    "ms-pl": ["this license governs use of the accompanying software if you use the software you accept this license",
              "microsoft public license ms pl"],
    "ms-rl": ["microsoft reciprocal license ms rl"],
    "upl-1.0": ["the universal permissive license upl version 1 0"],
    "sspl-1.0": ["server side public license version 1"],
    "elastic-2.0": ["you may not provide the software to third parties as a hosted or managed service"],
    "mulan-2.0": ["you can use this software according to the terms and conditions of the mulan psl v2"],
    "cecill": ["this software is governed by the cecill license under french law"],
    "vim": ["vim is charityware you can use and copy it as much as you like"],
    "proprietary": ["all rights reserved unauthorized copying of this file via any medium is strictly prohibited",
                    "unauthorized copying of this file via any medium is strictly prohibited"],
}
