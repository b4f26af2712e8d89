"""Fingerprints of the built-in long licenses, precomputed with ``licenses.fingerprint_catalogue``.

A license has one entry for its full published text, and one for its terms without the title,
preamble and appendix, which projects often edit.
"""

from __future__ import annotations

# Keyed by canonical text suffix. Each line holds an SPDX identifier, size in bytes and SHA-256.
DIGESTS = {
    "lity end of terms and conditions": """
        Apache-2.0 8766 63d62d0a6de84096f8f691c3a21896d65d9e19cb77dd03d50e818ce8f7c31773
    """,
    "nd limitations under the license": """
        Apache-2.0 9851 23e39ff3f48b6cbfd561928dfcb02eea5de7fffa2b943a1ea32c4158a9d95a6f
    """,
    "for a particular purpose the end": """
        Artistic-1.0-Perl 5796 b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49
    """,
    "t to this cc0 or use of the work": """
        CC0-1.0 6625 1ed636e12cf722e6c9b6e716475802baa60f4dc12bd171ccc5aef9ade5ca9c2e
    """,
    "ermit their use in free software": """
        GFDL-1.2-only 19517 acec3597763489be8ef21cf2e96b3ed208cb48bcddc6c598aff3724672e280f0
        GFDL-1.3-only 21941 96126db0aa4a0e77dd3344ee5c1afb9c7243997a829d69325ebcb1448f7264e3
    """,
    "ages end of terms and conditions": """
        GPL-1.0-only 7179 a85f32ee6eb3c678440b723c091de895eaf08ca306871a44fc5054e3534e912f
        GPL-2.0-only 11750 7ddc5b37431b418a1ce4fbe062d587b1ddf70be4be3b5d4f629d49449ab7dd01
        LGPL-2.0-only 17113 705c7045f75c7576645d077c9f5669321744d9e72226073dbcadd0955dbcc19f
        LGPL-2.1-only 17570 cbe0ebab86c8c5b2c49b2bc0b4d9da43031f64e9376be7da8845a45c561ad2b2
    """,
    "f vice that s all there is to it": """
        GPL-1.0-only 11720 24428747da5f6b009ab1f6f40c7b294f616376be5f950c57cddc780f784a319c
        LGPL-2.0-only 24059 e3320b0735f02e7844613fcdbac0b85180577f6be7c2fa0a125580d7768eaef5
        LGPL-2.1-only 25140 8af9e66a26153d73af584ba1d0597c8667a788aba9fd08837c3f7a6571c9fdf3
    """,
    " license instead of this license": """
        GPL-2.0-only 17066 8749bf3bc8d64b7b01f56e6146d2212fce3f355b4dc5c247753f8b96071c7894
    """,
    " fee end of terms and conditions": """
        GPL-3.0-only 27490 cc2a5761dc227055812224e00b5c693c14a7315c8d6a2d341474499661649e4e
    """,
    "u org licenses why not lgpl html": """
        GPL-3.0-only 33283 78aa23ce656f8a21031b020b4bae1939f1744d60cfeea294bdd8249729cdfc5c
    """,
    "ose that version for the library": """
        LGPL-3.0-only 7060 6a1e21cb1f0adda77c68071a8eeadb804a92ffdcaa150c17f976711652333fa0
    """,
    "urce code for your modifications": """
        MPL-1.1 22323 859c11e6852c7be156c7a4e01d4e1cdf09a1f8c7342ccdb0df67cb116192a4a3
    """,
    "the mozilla public license v 2 0": """
        MPL-2.0 14282 cda31a97738db03089dc39a39c66ef593b6efe7ef676526cf5f5ae083db7cdc2
    """,
}


def known_digests() -> list[dict[str, str | int]]:
    """Return the ``license_id``, ``digest``, ``size`` and ``ending`` of each entry."""
    return [
        {
            "license_id": license_id,
            "digest": digest,
            "size": int(size),
            "ending": suffix,
        }
        for suffix, entries in DIGESTS.items()
        for license_id, size, digest in map(str.split, entries.strip().splitlines())
    ]
