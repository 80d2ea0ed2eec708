"""The fact does not depend on the order or partitioning of its inputs."""

from pyspark.sql import functions as F

from cumulus.plans.build import DashboardBuild
from cumulus.sources.tables import RefreshInputs


def test_fact_independent_of_input_order(spark, sf0001):
    inputs = RefreshInputs.from_folder(spark, sf0001)

    def scramble(df, seed):
        return df.repartition(5).orderBy(F.rand(seed))

    scrambled = RefreshInputs(scramble(inputs.confirmed, 1), scramble(inputs.recovered, 2),
                              scramble(inputs.deaths, 3), scramble(inputs.lookup, 4),
                              inputs.country_groups, inputs.display_names,
                              scramble(inputs.test_reports, 5))
    a = DashboardBuild(inputs).fact
    b = DashboardBuild(scrambled).fact
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0
