"""Preparing text corpora for training language models.

Every operator takes a DataFrame with an integer `doc_id` and a `text`, and follows the same rules:

* A document is a distinct id. Rows without an id are left out, and of several rows with one id the
  one with the greatest text counts, so repeating a row changes nothing.
* A null text is an empty text. Texts are processed whole; a task needs memory in proportion to the
  longest one.
* Other columns are ignored unless the operator names them, whatever they are called.
* An empty table gives an empty result with the usual columns.
* Intermediate results go to the shared checkpoint folder, so they outlive any executor.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
