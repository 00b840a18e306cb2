"""Schemas for the main feed's six entities: fields, types, allowed values and foreign keys.

Validation rules, Bronze types, hashes and merge keys are all derived from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

TEXT = "string"
DATE = "date"
TIMESTAMP = "timestamp"
MONEY = "decimal(18,2)"
SCORE = "decimal(10,4)"

OPERATION = "operacao_cdc"


@dataclass(frozen=True)
class Field:
    """A business column, ingested as a string and cast to ``data_type`` in Bronze."""

    name: str
    data_type: str = TEXT
    required: bool = True
    allowed: tuple[str, ...] = ()


@dataclass(frozen=True)
class Parent:
    """A foreign key's parent entity, and the flag column that marks the reference as valid."""

    entity: Entity
    flag: str


@dataclass(frozen=True)
class Entity:
    """A feed table. The first field is the business key; the last was added by schema evolution."""

    name: str
    event_time: str
    fields: tuple[Field, ...]
    parents: tuple[Parent, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def typed_fields(self) -> list[Field]:
        return [field for field in self.fields if field.data_type != TEXT]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def evolution_column(self) -> str:
        return self.fields[-1].name

    @property
    def schema_version(self) -> str:
        """SQL expression that infers a row's schema version, ``v1`` or ``v2``."""
        return f"if({self.evolution_column} IS NULL, 'v1', 'v2')"

    @property
    def is_change_log(self) -> bool:
        """Whether this is a CDC entity, which keeps version history instead of one row per key."""
        return OPERATION in self.columns

    @property
    def subject(self) -> str:
        """The entity name without the ``_cdc`` suffix."""
        return self.name.removesuffix("_cdc")

    def allowed(self, column: str) -> tuple[str, ...]:
        return self.fields[self.columns.index(column)].allowed


_CDC_FIELDS = (
    Field("data_atualizacao", TIMESTAMP),
    Field(OPERATION, allowed=("I", "U", "D")),
)

CLIENTS = Entity(
    "clientes_cdc",
    event_time="data_atualizacao",
    fields=(
        Field("cliente_id"),
        Field("cpf"),
        Field("nome"),
        Field("data_nascimento", DATE),
        Field("cidade", required=False),
        Field("uf", required=False, allowed=("BA", "PE", "CE", "SP", "RJ")),
        Field("status_cliente", allowed=("ATIVO", "INATIVO")),
        *_CDC_FIELDS,
        Field("segmento_cliente", required=False),
    ),
)

ACCOUNTS = Entity(
    "contas_cdc",
    event_time="data_atualizacao",
    fields=(
        Field("conta_id"),
        Field("cliente_id"),
        Field(
            "tipo_conta",
            allowed=("CONTA_CORRENTE", "CONTA_POUPANCA", "CONTA_PAGAMENTO"),
        ),
        Field("agencia", required=False),
        Field("saldo", MONEY),
        Field("limite_credito", MONEY, required=False),
        Field("status_conta", allowed=("ATIVA", "BLOQUEADA", "ENCERRADA")),
        Field("data_abertura", DATE),
        *_CDC_FIELDS,
        Field("modalidade_atendimento", required=False),
    ),
)

CARDS = Entity(
    "cartoes_cdc",
    event_time="data_atualizacao",
    fields=(
        Field("cartao_id"),
        Field("conta_id"),
        Field("tipo_cartao", allowed=("CREDITO", "DEBITO", "MULTIPLO")),
        Field("bandeira", allowed=("VISA", "MASTERCARD", "ELO")),
        Field("limite_cartao", MONEY),
        Field("status_cartao", allowed=("ATIVO", "BLOQUEADO", "CANCELADO")),
        Field("data_emissao", DATE),
        *_CDC_FIELDS,
        Field("cartao_virtual", required=False),
    ),
)

TRANSACTIONS = Entity(
    "transacoes",
    event_time="data_transacao",
    fields=(
        Field("transacao_id"),
        Field("conta_id"),
        Field("cartao_id", required=False),
        Field(
            "tipo_transacao",
            allowed=("PIX", "TED", "DOC", "COMPRA_CARTAO", "SAQUE", "PAGAMENTO_BOLETO"),
        ),
        Field("valor", MONEY),
        Field("status_transacao", allowed=("APROVADA", "NEGADA", "PENDENTE")),
        Field("data_transacao", TIMESTAMP),
        Field("estabelecimento_id", required=False),
        Field("data_ingestao_origem", TIMESTAMP),
        Field("canal_transacao", required=False),
    ),
    parents=(Parent(ACCOUNTS, "conta_valida"), Parent(CARDS, "cartao_valido")),
)

RISK_EVENTS = Entity(
    "eventos_risco",
    event_time="data_evento",
    fields=(
        Field("evento_risco_id"),
        Field("transacao_id"),
        Field(
            "tipo_evento",
            allowed=(
                "VALOR_ATIPICO",
                "LOCALIZACAO_SUSPEITA",
                "MULTIPLAS_TENTATIVAS",
                "DISPOSITIVO_NOVO",
                "POSSIVEL_FRAUDE",
            ),
        ),
        Field("score_risco", SCORE),
        Field("nivel_risco", allowed=("BAIXO", "MEDIO", "ALTO", "CRITICO")),
        Field("data_evento", TIMESTAMP),
        Field("modelo_risco_versao", required=False),
    ),
    parents=(Parent(TRANSACTIONS, "transacao_valida"),),
)

REFUNDS = Entity(
    "estornos",
    event_time="data_estorno",
    fields=(
        Field("estorno_id"),
        Field("transacao_id"),
        Field("valor_estorno", MONEY),
        Field(
            "motivo_estorno",
            allowed=(
                "FRAUDE",
                "DUPLICIDADE",
                "CLIENTE_NAO_RECONHECE",
                "ERRO_OPERACIONAL",
                "CANCELAMENTO",
            ),
        ),
        Field("status_estorno", allowed=("SOLICITADO", "APROVADO", "NEGADO")),
        Field("data_estorno", TIMESTAMP),
        Field("origem_solicitacao", required=False),
    ),
    parents=(Parent(TRANSACTIONS, "transacao_valida"),),
)

CDC_ENTITIES = (CLIENTS, ACCOUNTS, CARDS)
CHILD_EVENTS = (RISK_EVENTS, REFUNDS)
EVENTS = (TRANSACTIONS, *CHILD_EVENTS)
ENTITIES = (*CDC_ENTITIES, *EVENTS)
