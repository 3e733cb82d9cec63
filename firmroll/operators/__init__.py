"""Operators that take DataFrames and return DataFrames.

Refresh pipeline: ``profiles``, ``rules``, ``dictionary``, ``tagging`` and ``loading``.

Register reports: ``activities``, ``audits``, ``clients``, ``curation``, ``history``,
``segments``, ``sketches`` and ``synonyms``.

Domain-independent building blocks: ``keyed``, ``skew``, ``ordered``, ``intervals``,
``components``, ``propagation``, ``itemsets``, ``set_cover``, ``set_similarity``,
``edit_distance``, ``classifier`` and ``clustering``.
"""
