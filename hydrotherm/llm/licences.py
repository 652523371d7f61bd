"""Texts of short licences, digests of long ones and the notices that stand for a licence, by SPDX identifier."""

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_HEAD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAME = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_TAIL = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

LICENCE_TEXTS = [
    ("MIT", _MIT),
    ("MIT", f"MIT License\n{_MIT}"),
    ("MIT", f"The MIT License (MIT)\n{_MIT}"),
    ("ISC", f"{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_AS_IS}"),
    ("ISC", f"ISC License\n{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_AS_IS}"),
    ("0BSD", f"{_GRANT}.\n{_AS_IS}"),
    ("BSD-2-Clause", _BSD_HEAD + _BSD_TAIL),
    ("BSD-2-Clause", f"BSD 2-Clause License\n{_BSD_HEAD}{_BSD_TAIL}"),
    ("BSD-3-Clause", _BSD_HEAD + _BSD_NAME + _BSD_TAIL),
    ("BSD-3-Clause", f"BSD 3-Clause License\n{_BSD_HEAD}{_BSD_NAME}{_BSD_TAIL}"),
]

# One-line notices by which a text names its licence.
LICENCE_NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

# SHA-256 digests of the canonical form of long licences, by SPDX identifier: complete texts, those without the
# appendix on how to apply them, and those with former postal addresses of their publisher.
LICENCE_DIGESTS = {
    "Apache-2.0": [
        "adf220ee02537f83220e088f4488ca0e7557d614fac1cc48967b41d13911d6e0",
        "c46dfd45ed4a19fe4a99eaed08590a0c093e3a0b73c293ece466f468b902aff3",
        "9446b99128ec9c3946adbb681853599f3a5f01a69d6c0762a9d0ab699868d801",
        "0be25ae8b112b6c47bf696a745855eebba678079747ad8bbf877d928555027f1",
        "bb531182159142b308d308fe34391e6848d93f2a2ed991087b686ec75f9dbb1d",
        "c936c3be4c0e23ce771b851922c44c2c6bbb0fb8c42f59ae99cf57ebd223697c",
        "c348fad4100086120c9a4f71602579f6f49d5ca97ae96d36cf377b10e6e79871",
        "1bed9fad64305f9bbca5524dc8154dd51697db9d9cb58a22857a48cbd618979f",
        "eae86dc2a3c044d64f8aa6ebe7eba2bc43118ecde6504d61494e39e6e3656d13",
        "64bc47d65c625a074bfe4deb8661dccb57bc45e7aad314748e7201e8237df594",
        "6df86d8a2cfe223d6d0bacefbfeff6b07e4861587bf8be1a31dcad87a1581967",
        "2fc54405737c64959b7f6b3252608508421c0d10ccafd3852e78e1b48685e104",
    ],
    "Artistic-1.0-Perl": [
        "08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702",
    ],
    "CC0-1.0": [
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    ],
    "CC-BY-SA-4.0": [
        "6fd32d7fe30fa66c101714769c97e3e375bdf90cc19532508e2dfb4d98a92a9d",
    ],
    "GFDL-1.2-only": [
        "a1f0df2b18313280767d46545d9055f62d3e43865e62729dcfd6ec0c0c240ca2",
        "15f6a8d360ffdecc988c29279c00f23e20de17f14f2a06572ab0d41de6e98b7b",
        "4586dba5ddfcf100fb8904f8e9ed3b5c8475c6a35c144d40b2c7904ea874cef1",
        "5c083164ec08b233a6e2819c8c6d4f66a18fb74372858b0f8f418511dfd7adc0",
    ],
    "GFDL-1.3-only": [
        "2d36daeff2ad303badb6dee8149748be25e22974dd468e1e8a55cf40f16fc01d",
    ],
    "GPL-1.0-only": [
        "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224",
        "89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70",
        "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc",
        "71fa4bd5fde166ce4fa896f8698e1bcf77024e8a262598b2ea4d3bcad7b6812f",
        "efcbd5d5f621ec465277efcb03890a7fae6d9253e17b05ef7d7c6f90729a0fc9",
        "858bb219a7a780439b4bc4b70a09728cb4a536c4609a75c282fdaf69c8a85201",
        "6ca08526ee81355436001f14a8806abe1b624bd69c193bcb74e2abc8e629ade5",
        "d3f2fd6ccabfae9813d009b1230c846c9d2184c61967399bebf30901e2c80155",
        "9b80eb3145b87968fde482b384ff47a39c81a9f3f04b7b569a2876c47d7ebdf8",
        "98c96304603be152968c123e484f744c9b51ebd341914aee6eea5c39133891e1",
        "ac9f80a0d38a1e001427acb1e9fa5f9a23aee35e40ee2759901306fd4e382697",
        "6b8aa061ab2468f72680f44d91b7b093a92b1f5b12af8a9ff0e0efa0f1ad9d32",
        "3b2524d27cb227016df68d1515394e8993b4bbf50c77d600de91a4399cb28f90",
        "c0734228e33375b72256fed50d8056b50049dff71f408765af98cd4384a7434a",
        "7b86297a2762700b078231c8b488809b0f63cac5e298d74f4270d251bbef230f",
    ],
    "GPL-2.0-only": [
        "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821",
        "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808",
        "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34",
        "3f6302b11b06e2ba13b2ac80ac77a1979662ab69ce0b459e03a0238dd35d3518",
        "d111d1c24a44c987fb91de3ce5aab3ec35d8061a2c8a41ffaa8bb64c47df6960",
        "2abe4f2f5ebff4aa8ed567a0cea0b9820cd074d9d7eda91d90df08701b51faa2",
        "58f387b55eb95a9c5a6ef16e9064e1bfa9420a69181c677ee6eddf6ed1397cfd",
        "78e9c9f811bd1ba04ed6d619d3e51a759305d2f124cee9defa3535ba4a24bd25",
        "b1abfb46077acd6c0450274e16fe4cb4610ec546c090c5977a069c5f74340774",
        "1188bd946c8b086fe6ea384131bc5e4725728e74e0fe1902762c9c87ec4bd36a",
        "acaf68e303fe7610fff5b930bace57b87821d132bc434f4a104512da48f8bb6c",
        "ba8b5323b72bf2f2c5d07074133b38292e0fa23fde8fa48771ba8a04cccacddd",
        "aa997bc1c3422ccdc7ccabdc6f9aaa9ce2ebeed7be208887d2b13ff901326c75",
        "031ce0347a7bfaa9fea9fb34dc0def0f70d366e9b6aeab50cf9537178d0d9d50",
        "c2eea7a9d82a254e540a96d8107801d93d00bcef2742a78b7e8e8d0c0efcbd1c",
        "a83735e3cda0f940b58b0f6916fe433880a1fc18f8d5768d023f0ed777d8259d",
        "1c597e4f5a433be3e767a47b1afa26494fbadcb80dca3c654cffc01a32976de7",
        "1205db3afc4cdc4e3f7e6321383e8fb55af868ab2ec72ddf38e68788be77aa97",
        "9bd057847abcffd3f15185fad140e3672c126a542d4849381ab82e33384d56a1",
        "765649880cdff92fe5ac36da2f80c5d70533878beda24dba289f983bd3913453",
        "204354f4ce2c7d402ca9ad1c08c91b4301b495a0769207c9817a1e1536f3dab2",
        "2dddfb21baee920dbbc3d75228da3d2104eb54e673ef5f867ab4495e23c974fc",
        "2d5106d375402f83b041785ad1b9925ed45196d448c7db5889cf8d50aece384b",
        "8c1c2994cc30a83607e645d0c7bfe94908618dbc8797ce927cf2fe8ebf674752",
        "724c8299687866f11de217ce9f08e16805bc84b71e66d8c4ea1307d371e33a4f",
        "949d7b0a70d9281ea0bb37fd8aa082f26cd4efcfbb376d0dccad043e772c09a0",
        "71f3bc98cacf711b6e2ff997b37641e59cc5bf623e7c0f0e8343aed2626f4ec9",
        "42a2063beecb82de51a227e52a22e4acf4fa0d052827262e6bb57835e02e10e9",
        "bdf38469899e13b914cf4555a4606ddcc8b2faddcedc662286f649b36212f225",
        "3417af4a4eb07583be14c0185e9a1834057e320931de2c5bf39c217a03fe79a0",
        "a6feb63b33a8edbd960f568d1de736ddb819bc39c1e9393850c2705a980c2964",
        "dcd7b97a58f002cca117b733640dd811ce0436beab20bbe888234d58c6198aec",
        "e92f1fb18f85245a26c26118f0f9fffa2938ca691a90033b02a7648f9cead700",
        "495877256ecdef82618fbdecb4b93ffbb12ad21a4e2ea8c5ad51cfe666eb14de",
        "41326808ad324a2d0a7d92184ee37e7903e2f17ceda2f0bdb2610155d8ab5cd9",
        "e249f505e62dffe815578ec3db5a6db73656b478c8009135cab65e1168f7dc96",
        "60337b30a58e450be2a99c6b2cba9832635176b8124745722ec527d590c313b2",
        "88883014c1fe63c13c3188405e7c425b67cc7cb087c7fa51f694dbfb6976bc8e",
        "417e800e7fd34292e96f28ba91c8080a4502d314a20935675860580402e8372b",
    ],
    "GPL-3.0-only": [
        "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a",
        "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191",
        "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636",
        "9faf4f9b13ca844eeee37346a77dec74f558096ac2b418782a99c8afe4c772da",
    ],
    "LGPL-2.0-only": [
        "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908",
        "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2",
        "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260",
        "bdb969a377f6160f4ad0ed61171a77004650a9c2517d62828be29f35b6bf6b31",
        "2652838d994cbfd49626674c95d3dd21f6f86da9dcd7b97e2a33347147ba5323",
        "09bda551cd6a1058f0e9053b4e2fcc0bfb193e8bb1e1485734c5113235b4a30d",
        "084782a05c82d5e85c704f06bab601971e84b3b9b90a51c95ffcff2b342d9cf2",
        "dc842683831d008ff5f32600206cfd765e4d05df71fe831b1b4b31462fa2fff1",
        "5ce88337a2fce97b0f2b6aac63afc49927c0dc31e15bf530a83e603e1d298d8b",
        "feb45efa998ac9d6ca85b1b2b7dfb124a14b1e88f579d2de38fe3a7970ce7380",
        "cbc927caf696ef44b2fbebe29ffa45a5fccf0a64c78f2b85678a11032ebb3318",
        "d40504a2bf1a1a86ee76e642ced31126577d21774b1ac0a222ce730ec78d7108",
        "0e3c184176a70698802350b8f697a92e908601a66f8f622e8d4c08c9e90e0a8f",
        "5d55350b4669490b0e66370e797e3ad2b94c2f2df83fc528f03e4ef706914e73",
        "c7de4b21da394bbb98407cbdd151af9fe43076eccce5ecd393e12a1eb70a3bfc",
        "8e1ec403722434c2951c2e88e9802906c46d9e8bfa59fc4a50fa127211918f01",
    ],
    "LGPL-2.1-only": [
        "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891",
        "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df",
        "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4",
        "e8379077377b4f1cf6d306654dca012e99fec5e9a13474071c353ba3557fc48b",
        "1d2a09e288311515cd0682b55db758224412a4901ca0578bf16420229d5190c4",
        "5c42345581e1857951a2f5c540eae7981a9540e2d41028f448a195bb48dd33f0",
        "bd06b7347431b0fc243c0e32d1668ab362329b4a591386570abd310334f6fbdb",
        "df8b7d554d9ba4683d95046dc0cd8fdf6c063841a3cfabcf242ab40e69237421",
        "a5ac783c64dc7fa3fe7b641692ee7b8da491bd87f613c9bb99618a9469e71c47",
        "0de2e3ba00ed5f309ce9d71663e50ea414063f6e46865f2d80d4ad038f268c87",
        "925c28788af11361f32b5b10dbeb4454be64e8448ed4a7c0926618a5d8a85bfb",
        "3bde1ca18489d8594a2c0c04b5ae1003c1795d1680675f4ef758325e1e1c3169",
        "5db6a0cf025514ea4a904dd0c2731b3a48aec5259d5f1ec782685806040d7b6a",
        "4f163e21ac81a5bb5b92c19ede75a32428e1338af052850b5a7c1162f56ca800",
        "e8569a0bd486071c6889615f7a331a9c15914f9f684e92e729d2b90d5bed08f9",
    ],
    "LGPL-3.0-only": [
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ],
    "MPL-1.1": [
        "f77c59051c0127d677dcce7ba0d4733294974749a7b4155250912498d92767d6",
    ],
    "MPL-2.0": [
        "9e79a7d513376f6fa1500e4df4f6276c6e7e61c5c3e28dcdb1acee24033acc56",
    ],
}
