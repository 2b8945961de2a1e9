"""Weekly prescriber reporting and sales-territory analytics on Spark."""

import sys

from pyspark import cloudpickle

from fieldrx.settings import MailSettings, Settings

__all__ = ["MailSettings", "Settings"]

# Pickle by value so that the few helpers used inside tasks are serialized with the task and
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
