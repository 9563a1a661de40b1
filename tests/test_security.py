"""Tests for service credentials. All principals and passwords are dummy values."""

import socket
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError

from tableferry import LoginError
from tableferry.errors import format_error
from tableferry.sources import security
from tableferry.sources.security import Credentials, KerberosLogin, StoredPassword

NORTH = KerberosLogin("hive/gate@NORTH.TEST", "north.keytab")
SOUTH = KerberosLogin("ferry@SOUTH.TEST", "south.keytab")


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Return the URI of a real JCEKS store with ``opensesame`` under the alias ``shop``."""
    store_uri = f"jceks://file{tmp_path_factory.mktemp('store')}/passwords.jceks"
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = hadoop.conf.Configuration()
    hadoop_conf.set("hadoop.security.credential.provider.path", store_uri)
    (provider,) = hadoop.security.alias.CredentialProviderFactory.getProviders(
        hadoop_conf
    )
    password_chars = (
        spark._jvm.java.nio.CharBuffer.allocate(10).put("opensesame").array()
    )
    provider.createCredentialEntry("shop", password_chars)
    provider.flush()
    return store_uri


def config_with(**source):
    return {
        "job": {"id": "nightly"},
        "source": {"hive": {"jdbcUrl": "jdbc:postgresql://host/db", "database": "shop"}}
        | source,
        "target": {"hive": {"database": "copy"}},
        "tables": [],
        "transfer": {"batchSize": 500, "parallelism": 4, "enableAudit": False},
    }


def test_login_error_identifies_missing_alias_or_store(spark, store):
    with pytest.raises(LoginError, match="no password named other"):
        StoredPassword(store, "other").reveal(spark)
    with pytest.raises(LoginError, match="can't open nowhere://"):
        StoredPassword("nowhere://file/x", "shop").reveal(spark)


def test_auth_to_local_rules_match_only_source_and_target_realms(spark):
    settings = Credentials(NORTH, SOUTH).session_settings()
    kerberos_name = (
        spark._jvm.org.apache.hadoop.security.authentication.util.KerberosName
    )
    original_rules = kerberos_name.getRules()
    kerberos_name.setRules(settings["spark.hadoop.hadoop.security.auth_to_local"])
    try:
        assert kerberos_name(NORTH.principal).getShortName() == "hive"
        assert kerberos_name(SOUTH.principal).getShortName() == "ferry"
        with pytest.raises(Py4JJavaError, match="No rules applied"):
            kerberos_name("ferry@NORTHxTEST").getShortName()
    finally:
        kerberos_name.setRules(original_rules)


def test_session_settings_are_derived_from_logins():
    assert Credentials(source=NORTH).session_settings() == {}
    host_login = KerberosLogin("ferry/_HOST@SOUTH.TEST", "south.keytab")
    assert Credentials(SOUTH, host_login).session_settings() == {
        "spark.kerberos.principal": f"ferry/{socket.getfqdn().lower()}@SOUTH.TEST",
        "spark.kerberos.keytab": "south.keytab",
        "spark.hadoop.hadoop.security.authentication": "kerberos",
    }


def test_login_fails_when_kerberos_is_disabled(spark):
    with pytest.raises(LoginError, match="Kerberos turned off"):
        Credentials(target=SOUTH).log_in(spark)


@pytest.mark.parametrize(
    ("logged_in_as", "logins"), [(SOUTH.principal, 0), ("someone", 1)]
)
def test_keytab_login_runs_only_when_principal_differs(
    spark, monkeypatch, logged_in_as, logins
):
    mock_ugi = Mock()
    mock_ugi.getCurrentUser().getUserName.return_value = logged_in_as
    monkeypatch.setattr(security, "_users", lambda session: mock_ugi)
    Credentials(target=SOUTH).log_in(spark)
    calls = [call.args for call in mock_ugi.loginUserFromKeytab.call_args_list]
    assert calls == [(SOUTH.principal, SOUTH.keytab)] * logins


def test_format_error_redacts_passwords_and_strips_stack_traces():
    error = OSError(
        "no route to jdbc:x://host?user=me&Password=opensesame&ssl=1\n\tat Somewhere"
    )
    assert format_error(error) == "no route to jdbc:x://host?user=me&Password=***&ssl=1"
    assert format_error(TimeoutError()) == "TimeoutError"
