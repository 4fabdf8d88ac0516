"""Partner-risk, company-risk, feature and matrix jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurisk.operators import company, features, matrices, partners, spending
from procurisk.operators.sinks import rebuild_table
from procurisk.sources import registers
from procurisk.sources.tables import Tables


def _partners(t: Tables) -> DataFrame:
    return registers.parse_partners(t.empresa_documento)


def partner_politician_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies with a partner who ran for office."""
    t = Tables(spark, tables_dir)
    return partners.partner_politician(_partners(t), t.candidatura)


def partner_sanctioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies with a personally sanctioned partner."""
    t = Tables(spark, tables_dir)
    return partners.partner_sanctioned(_partners(t), t.punicao)


def partner_beneficiary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company partners who receive welfare payments."""
    t = Tables(spark, tables_dir)
    return partners.partner_beneficiary(_partners(t), t.beneficios_sociais)


def partner_donor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose partner donated to a campaign."""
    t = Tables(spark, tables_dir)
    return partners.partner_donor(_partners(t), t.doacao_campanha)


def partner_campaign_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose partner was paid by a campaign."""
    t = Tables(spark, tables_dir)
    return partners.partner_campaign_vendor(_partners(t), t.despesa_campanha, t.candidatura)


def company_sanctioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sanctions against companies."""
    return company.company_sanctioned(Tables(spark, tables_dir).punicao)


def contracts_during_sanction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts signed strictly inside a sanction of their supplier."""
    t = Tables(spark, tables_dir)
    return company.contracts_during_sanction(t.punicao, t.fornecedor, t.contrato)


def company_donor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign donations in the company-link layout."""
    return company.company_donor(Tables(spark, tables_dir).doacao_campanha)


def company_campaign_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign expenses with the vendor as company."""
    t = Tables(spark, tables_dir)
    return company.company_campaign_vendor(t.despesa_campanha, t.candidatura)


def amendment_inflation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer-supplier pairs whose amendments exceed 1.5 times the contracts."""
    t = Tables(spark, tables_dir)
    return company.amendment_inflation(t.contrato, t.aditivo, t.fornecedor, t.entidade)


def company_precocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from founding to a supplier's first valid bid and contract."""
    t = Tables(spark, tables_dir)
    return company.company_precocity(
        t.proposta, t.contrato, t.fornecedor, registers.company_founding(t.empresa_documento)
    )


def activity_diversity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct activities, divisions, groups and classes per supplier company."""
    t = Tables(spark, tables_dir)
    return features.activity_diversity(registers.company_activity_codes(t.empresa_documento), t.fornecedor)


def competitor_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rivals per supplier over all lots."""
    return features.competitor_counts(Tables(spark, tables_dir).proposta)


def supplier_bid_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bidding profile per supplier and source system."""
    t = Tables(spark, tables_dir)
    return features.supplier_bid_profile(t.proposta, t.lote)


def supplier_contract_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract and amendment profile per supplier and source system."""
    t = Tables(spark, tables_dir)
    return features.supplier_contract_profile(t.contrato, t.aditivo)


def buyer_matrix_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Buyer risk matrix, rebuilt in full."""
    t = Tables(spark, tables_dir)
    df = matrices.buyer_matrix(t.entidade, t.contrato, t.proposta, t.lote)
    return rebuild_table(spark, df, output, "matriz_entidade")


def agency_matrix_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parent-agency risk matrix, rebuilt in full."""
    t = Tables(spark, tables_dir)
    df = matrices.agency_matrix(t.entidade, t.contrato, t.proposta, t.lote)
    return rebuild_table(spark, df, output, "matriz_orgao_superior")


def buyer_concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concentration of each buyer's contract spending among suppliers."""
    return spending.buyer_concentration(Tables(spark, tables_dir).contrato)


def buyer_monthly_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly contract spending per buyer."""
    return spending.buyer_monthly_spend(Tables(spark, tables_dir).contrato)


def single_bidder_top_buyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 buyers with the highest share of single-bid lots."""
    return spending.single_bidder_top_buyers(Tables(spark, tables_dir).lote)


def supplier_yearly_win_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots bid and won per supplier and year."""
    t = Tables(spark, tables_dir)
    return spending.supplier_yearly_win_rate(t.proposta, t.lote)
