"""Risk-matrix jobs and the upstream models they read.

:class:`RiskModels` names every derived model once, as a lazy DataFrame over
one folder of loaded tables, so each matrix job states only what it needs.
The full build (:mod:`procurisk.plans.full_build`) writes these models in
dependency order and reads them back instead of recomputing them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.operators import collusion, company, features, matrices, partners, political, supplier_risk
from procurisk.operators.loads import sanction_replace_by_key
from procurisk.sources import register_loads, registers
from procurisk.sources.tables import Tables


class RiskModels:
    """Lazy upstream models over the tables of one folder."""

    def __init__(
        self, spark: SparkSession, tables_dir: str, restrict_partners: bool = True, materialize: bool = False
    ):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.restrict_partners = restrict_partners
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        """With ``materialize``, checkpoint each model as it is first used.

        The checkpoint lands in the session's shared checkpoint folder and cuts
        the lineage: readers scan the stored rows instead of re-expanding the
        model's plan, and a lost executor costs only the stage that read it.
        Each checkpoint is a job of its own, so this pays off when models are
        large and read many times; every matrix reads each model once, so the
        default plans them lazily as one query.  The full rebuild stores every
        model instead.
        """
        return df.checkpoint() if self.materialize else df

    @cached_property
    def documents(self) -> DataFrame:
        """Company register documents, parsed (the full rebuild stores them once)."""
        return registers.as_documents(self.t.empresa_documento)

    @cached_property
    def partners(self) -> DataFrame:
        return registers.parse_partners(self.documents)

    @cached_property
    def supplier_partners(self) -> DataFrame:
        """Partners of companies that are suppliers: registers shrink before person matching.

        Only the matrices need this restriction; a full build keeps every
        partner so that the partner-risk tables are complete.
        """
        if not self.restrict_partners:
            return self.partners
        docs = self.t.fornecedor.select(F.col("documento").alias("cnpj")).where(F.col("cnpj").isNotNull())
        return self._keep(self.partners.join(docs.distinct(), "cnpj", "left_semi"))

    @cached_property
    def companies(self) -> DataFrame:
        return self._keep(
            registers.latest_company_documents(self.t.empresa_documento)
        )

    @cached_property
    def headcount(self) -> DataFrame:
        staff = self.t.funcionarios_empresa.withColumnRenamed("n_vinculos", "n_funcionarios")
        return self._keep(registers.headcount_by_year(register_loads.headcount_rows(staff)))

    # partner risk
    @cached_property
    def politicians(self) -> DataFrame:
        return self._keep(
            partners.partner_politician(self.supplier_partners, self.t.candidatura)
        )

    @cached_property
    def sanctioned_partners(self) -> DataFrame:
        return self._keep(
            partners.partner_sanctioned(self.supplier_partners, self.t.punicao)
        )

    @cached_property
    def beneficiary_partners(self) -> DataFrame:
        return self._keep(
            partners.partner_beneficiary(self.supplier_partners, self.t.beneficios_sociais)
        )

    @cached_property
    def donor_partners(self) -> DataFrame:
        return self._keep(
            partners.partner_donor(self.supplier_partners, self.t.doacao_campanha)
        )

    @cached_property
    def vendor_partners(self) -> DataFrame:
        return self._keep(
            partners.partner_campaign_vendor(self.supplier_partners, self.t.despesa_campanha, self.t.candidatura)
        )

    # company risk
    @cached_property
    def sanctioned_companies(self) -> DataFrame:
        return self._keep(
            company.company_sanctioned(self.t.punicao)
        )

    @cached_property
    def donor_companies(self) -> DataFrame:
        return self._keep(
            company.company_donor(self.t.doacao_campanha)
        )

    @cached_property
    def vendor_companies(self) -> DataFrame:
        return self._keep(
            company.company_campaign_vendor(self.t.despesa_campanha, self.t.candidatura)
        )

    @cached_property
    def precocity(self) -> DataFrame:
        return self._keep(
            company.company_precocity(
                self.t.proposta, self.t.contrato, self.t.fornecedor, registers.company_founding(self.documents)
            )
        )

    # collusion
    #: Pairs that both detectors below start from (the full rebuild stores them once).
    frequent_pairs: DataFrame | None = None

    @cached_property
    def same_group(self) -> DataFrame:
        return self._keep(
            collusion.collusion_same_group(
                self.t.proposta, self.t.lote, self.t.fornecedor, pairs=self.frequent_pairs
            )
        )

    @cached_property
    def same_phone(self) -> DataFrame:
        return self._keep(
            collusion.collusion_same_phone(
                self.t.proposta,
                self.t.lote,
                self.t.fornecedor,
                registers.company_phones(self.documents),
                pairs=self.frequent_pairs,
            )
        )

    @cached_property
    def shared_partner(self) -> DataFrame:
        return self._keep(
            collusion.collusion_shared_partner(self.t.proposta, self.t.lote, self.t.fornecedor, self.partners)
        )

    @cached_property
    def price_difference(self) -> DataFrame:
        return self._keep(
            collusion.collusion_price_difference(self.t.proposta, self.t.lote, self.t.fornecedor)
        )

    @cached_property
    def top_loser(self) -> DataFrame:
        return self._keep(
            collusion.collusion_top_loser(self.t.proposta, self.t.lote, self.t.contrato, self.t.fornecedor)
        )

    # features
    @cached_property
    def activities(self) -> DataFrame:
        return self._keep(
            features.activity_diversity(
                registers.company_activity_codes(self.documents), self.t.fornecedor
            )
        )

    @cached_property
    def ties(self) -> DataFrame:
        return supplier_risk.party_ties(
            self.politicians, self.donor_companies, self.donor_partners, self.vendor_companies, self.vendor_partners
        )

    @cached_property
    def keys(self) -> DataFrame:
        return self._keep(
            supplier_risk.supplier_keys(self.t.proposta, self.t.contrato, self.t.fornecedor)
        )

    @cached_property
    def flags(self) -> DataFrame:
        return self._keep(
            supplier_risk.supplier_flags(
                self.keys,
                politicians=self.politicians,
                sanctioned_partners=self.sanctioned_partners,
                beneficiary_partners=self.beneficiary_partners,
                donor_partners=self.donor_partners,
                vendor_partners=self.vendor_partners,
                sanctioned_companies=self.sanctioned_companies,
                donor_companies=self.donor_companies,
                vendor_companies=self.vendor_companies,
                same_group=self.same_group,
                same_phone=self.same_phone,
                shared_partner=self.shared_partner,
                price_difference=self.price_difference,
                top_loser=self.top_loser,
            )
        )

    @cached_property
    def supplier_matrix(self) -> DataFrame:
        return self._keep(
            supplier_risk.supplier_matrix(
                self.flags,
                self.companies,
                features.supplier_bid_profile(self.t.proposta, self.t.lote),
                features.supplier_contract_profile(self.t.contrato, self.t.aditivo),
                self.activities,
                self.ties,
                features.competitor_counts(self.t.proposta),
                self.precocity,
                self.headcount,
            )
        )

    @cached_property
    def network(self) -> DataFrame:
        return self._keep(
            network_of(self)
        )

    @cached_property
    def politician_matrix(self) -> DataFrame:
        return political.politician_matrix(
            self.t.candidatura,
            self.t.fornecedor,
            self.t.contrato,
            self.keys,
            self.politicians,
            self.donor_companies,
            self.donor_partners,
            self.vendor_companies,
            self.vendor_partners,
            self.network,
        )


def party_ties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parties per company through partners, donations and campaign payments."""
    m = RiskModels(spark, tables_dir)
    return supplier_risk.party_ties(
        partners.partner_politician(m.partners, m.t.candidatura),
        m.donor_companies,
        partners.partner_donor(m.partners, m.t.doacao_campanha),
        m.vendor_companies,
        partners.partner_campaign_vendor(m.partners, m.t.despesa_campanha, m.t.candidatura),
    )


def supplier_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31 yes/no risk flags per supplier and source system."""
    return RiskModels(spark, tables_dir).flags


def supplier_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 78-column supplier risk matrix."""
    return RiskModels(spark, tables_dir).supplier_matrix


def risk_counts(m: RiskModels) -> DataFrame:
    return matrices.supplier_risk_counts(
        m.t.fornecedor,
        m.companies,
        m.activities,
        sanction_replace_by_key(m.t.punicao),
        m.politicians,
        m.sanctioned_partners,
        m.beneficiary_partners,
    )


def buyer_supplier_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer and supplier: six totals, activity diversity and risky-partner counts."""
    m = RiskModels(spark, tables_dir)
    return matrices.buyer_supplier_matrix(m.t.entidade, m.t.contrato, m.t.proposta, m.t.lote, risk_counts(m))


def agency_supplier_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parent agency and supplier, where the contract total is positive."""
    m = RiskModels(spark, tables_dir)
    return matrices.agency_supplier_matrix(m.t.entidade, m.t.contrato, m.t.proposta, m.t.lote, risk_counts(m))


def lot_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lot: price spread and counts of risky bidders."""
    m = RiskModels(spark, tables_dir)
    return matrices.lot_matrix(m.t.lote, m.t.proposta, m.t.entidade, m.supplier_matrix)


def network_of(m: RiskModels) -> DataFrame:
    links = political.political_links(
        m.t.fornecedor, m.politicians, m.donor_companies, m.vendor_companies, m.donor_partners, m.vendor_partners
    )
    risks = political.company_risks(m.beneficiary_partners, m.top_loser, m.supplier_matrix)
    return political.political_risk_network(links, risks)


def political_risk_network_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Politician-company pairs where the company carries a risk signal."""
    return RiskModels(spark, tables_dir).network


def politician_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate tied to suppliers with contracts: parties, offices, money and risky companies."""
    return RiskModels(spark, tables_dir).politician_matrix
