"""Authenticate to secured clusters with service credentials: Kerberos keytabs and stored passwords.

When started with a keytab, Spark renews its ticket and distributes delegation tokens to executors.
This module builds the required Spark configuration and ensures that a job runs only under the
configured identity.
"""

from __future__ import annotations

import logging
import os
import re
import socket
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tableferry.errors import ConfigError, LoginError, format_error

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KerberosLogin:
    """A Kerberos principal (``name[/host]@REALM``) and its keytab."""

    principal: str
    keytab: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^@\s;]+@[\w.-]+", self.principal):
            raise ConfigError(
                f"{self.principal!r} is no principal of the form name[/host]@REALM"
            )

    @property
    def realm(self) -> str:
        return self.principal.rpartition("@")[2]

    @property
    def local_principal(self) -> str:
        """The principal with the ``_HOST`` placeholder replaced by this machine's FQDN."""
        return re.sub(
            r"(?<=/)_HOST(?=@)", lambda _: socket.getfqdn().lower(), self.principal
        )


@dataclass(frozen=True)
class StoredPassword:
    """A password stored by alias in a Hadoop credential store, such as ``jceks://hdfs/a.jceks``."""

    store: str
    alias: str

    def reveal(self, spark: SparkSession) -> str:
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_conf.set("hadoop.security.credential.provider.path", self.store)
        try:
            password_chars = hadoop_conf.getPasswordFromCredentialProviders(self.alias)
        except Py4JJavaError as error:
            raise LoginError(
                f"can't open {self.store}: {format_error(error)}"
            ) from error
        if password_chars is None:
            raise LoginError(f"{self.store} holds no password named {self.alias}")
        return "".join(password_chars)


@dataclass(frozen=True)
class EnvironmentPassword:
    """A password read from an environment variable, as typically injected by a scheduler."""

    variable: str

    def reveal(self, spark: SparkSession) -> str:
        if self.variable not in os.environ:
            raise LoginError(
                f"the environment has no variable {self.variable} with the password"
            )
        return os.environ[self.variable]


@dataclass(frozen=True)
class Credentials:
    """A job's source and target credentials. ``target`` is the cluster on which Spark runs."""

    source: KerberosLogin | None = None
    target: KerberosLogin | None = None
    source_password: StoredPassword | EnvironmentPassword | None = None

    def session_settings(self) -> dict[str, str]:
        """Return the target cluster's Kerberos settings, to be applied before the session starts.

        If the clusters are in different realms, principals from both are mapped to their short
        names. Cross-realm trust must be configured in the KDCs.
        """
        if self.target is None:
            return {}
        settings = {
            "spark.kerberos.principal": self.target.local_principal,
            "spark.kerberos.keytab": self.target.keytab,
            "spark.hadoop.hadoop.security.authentication": "kerberos",
        }
        if self.source is not None and self.source.realm != self.target.realm:
            realm_pattern = "|".join(
                f".*@{re.escape(login.realm)}" for login in (self.source, self.target)
            )
            rules = (
                f"RULE:[{num_components}:$1@$0]({realm_pattern})s/@.*//"
                for num_components in (1, 2)
            )
            settings["spark.hadoop.hadoop.security.auth_to_local"] = " ".join(
                [*rules, "DEFAULT"]
            )
        return settings

    def log_in(self, spark: SparkSession) -> None:
        """Log in as the target principal, unless ``spark-submit`` has already done so.

        Raises ``LoginError`` if Kerberos is disabled, because Hadoop would silently skip the login
        and run the job as the user who started it.
        """
        if self.target is None:
            return
        ugi = _users(spark)
        principal = self.target.local_principal
        if not ugi.isSecurityEnabled():
            raise LoginError(
                f"can't log in as {principal}: this session has Kerberos turned off"
            )
        try:
            if ugi.getCurrentUser().getUserName() != principal:
                ugi.loginUserFromKeytab(principal, self.target.keytab)
        except Py4JJavaError as error:
            raise LoginError(
                f"can't log in as {principal}: {format_error(error)}"
            ) from error
        log.info("Logged in as %s", principal)


def current_user(spark: SparkSession) -> str:
    """Return the short name of the current Hadoop user, who may not have started the session."""
    return _users(spark).getCurrentUser().getShortUserName()


def _users(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.security.UserGroupInformation
