"""Operators for preparing language-model training data.

Each module holds one operator: WARC archives, licence scans, order-sensitive
fingerprints, token files, token counts, language identification, SimHash
near-duplicates, surrogates for personal data, benchmark decontamination and
source mixing.  ``common`` and the two format modules (``framed``, ``encoding``)
serve several of them.
"""
