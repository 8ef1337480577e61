"""Sessions created by the library are configured according to their master URL."""

import pytest

from assayflow.runtime import LOCAL_SETTINGS, SESSION_SETTINGS, get_session_settings


@pytest.mark.parametrize("master", ["local", "local[4]", "local[*]"])
def test_local_master_includes_local_settings(master):
    assert get_session_settings(master) == SESSION_SETTINGS | LOCAL_SETTINGS


@pytest.mark.parametrize("master", [None, "yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_excludes_local_settings(master):
    assert get_session_settings(master) == SESSION_SETTINGS
