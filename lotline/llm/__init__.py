"""Operators that turn a corpus of documents into training data for language models.

``exact_dedup``, ``near_dedup``, ``substring_dedup``  document and passage deduplication
``secret_scan``, ``personal_data``                    secrets and PII to exclude from training
``quality``, ``toxicity``                             filters trained on a small labelled set
``mixing``, ``packing``, ``token_shards``             order and layout of the training stream
``queries``                                           jobs that run each operator on a source folder

Operators take a DataFrame with a ``text`` column and, if they compare or order documents, an
integer ``doc_id``. The rules below apply to all operators; their own docstrings describe how they
handle ties, duplicate rows and null ids.

- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns pass through under any name. Output columns replace those with the same name.
- Several operators scan their input more than once, so it should be materialized.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
