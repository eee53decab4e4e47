"""Preparation of text corpora for training language models.

Each module holds one operation over DataFrames of documents, pages,
conversations or vectors, and the job that runs it over a folder of landed
tables.  Nothing else in the library depends on this subpackage.

* ``language``        - language identification
* ``lines``           - removal of passages that repeat across documents
* ``simhash``         - groups of near-identical documents
* ``minhash``         - groups of documents whose word shingles overlap
* ``decontamination`` - documents that leak benchmark items
* ``pieces``          - encoding into and decoding from a piece vocabulary
* ``token_counts``    - token totals kept current by signed changes
* ``licenses``        - licence notices and their inheritance by directory
* ``chat``            - chat rendering with loss masks
* ``topk``            - exact maximum inner product search
* ``vector_codes``    - short codes for vectors
* ``html_text``       - main text of web pages
* ``filter_audit``    - how text filters interact in every order
"""

from emporia.session import ship_by_value

ship_by_value(__name__)
