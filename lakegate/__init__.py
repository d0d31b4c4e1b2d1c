"""lakegate: object catalogs and path-based access policies on Spark.

Every operator is a plain DataFrame-in, DataFrame-out function built from
Spark SQL expressions, joins and aggregations, so it composes with
``DataFrame.transform`` and runs unchanged on a laptop or a large cluster.

Layout:

* ``lakegate.sources``   - reading the raw tables with their declared schemas,
  scanning file trees, saving and loading catalog snapshots.
* ``lakegate.functions`` - column expressions over keys and text.
* ``lakegate.operators`` - policy compilation, access decisions, catalog
  listings, mutations, the record table, audits and sketches.
* ``lakegate.plans``     - complete jobs that read a folder of tables and
  return a result DataFrame.
* ``lakegate.streaming`` - the same decisions and mutations as restartable
  Structured Streaming jobs.
"""

from lakegate.operators.access import (
    attach_policy,
    authorize_requests,
    classify_keys,
    decide,
    effective_permissions,
    resolve_locations,
    signed_in_only,
    visible_objects,
)
from lakegate.operators.catalog import folder_sizes, list_folder, list_folder_page, list_objects
from lakegate.operators.mutations import apply_requests, delete_objects, put_objects, read_objects
from lakegate.operators.policy import compile_policy, policy_matrix
from lakegate.operators.records import (
    authorize_records,
    create_records,
    delete_records,
    get_records,
    list_records,
    replay,
    update_records,
)
from lakegate.sources.snapshots import load_objects, save_objects
from lakegate.sources.tree import scan_objects

__version__ = "0.1.0"

authorize = authorize_requests

__all__ = [
    "attach_policy",
    "authorize",
    "authorize_requests",
    "classify_keys",
    "decide",
    "effective_permissions",
    "resolve_locations",
    "signed_in_only",
    "visible_objects",
    "folder_sizes",
    "list_folder",
    "list_folder_page",
    "list_objects",
    "apply_requests",
    "delete_objects",
    "put_objects",
    "read_objects",
    "compile_policy",
    "policy_matrix",
    "authorize_records",
    "create_records",
    "delete_records",
    "get_records",
    "list_records",
    "replay",
    "update_records",
    "load_objects",
    "save_objects",
    "scan_objects",
]
