"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and
read no other columns unless documented. Reporting operators return only their own output columns.
Filtering and editing operators preserve all input columns, regardless of name. Each text is loaded
in full, so task memory usage is proportional to the longest text.
"""

from heatline.session import register_module_by_value

register_module_by_value(__name__)
