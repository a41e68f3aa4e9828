"""Mappings from the XML elements and attributes of project files to DataFrame columns."""

from enum import IntEnum

from loadwright.sources.xml import Attribute, ElementArray, Field, DescendantArray, Text


class ParseDepth(IntEnum):
    """Level of detail to parse. Column metadata is most of a package, but few jobs need it."""

    NOTHING = 0
    SETTINGS = 1
    TASKS = 2
    COMPONENTS = 3
    COLUMNS = 4


FLAT_FILE_COLUMN = {
    "name": Attribute("ObjectName"),
    "delimiter": Attribute("ColumnDelimiter"),
    "max_width": Attribute("MaximumWidth"),
    "data_type": Attribute("DataType"),
}
FLAT_FILE_LAYOUT = {
    "format": Attribute("Format"),
    "code_page": Attribute("CodePage"),
    "qualifier": Attribute("TextQualifier"),
    "has_header": Attribute("ColumnNamesInFirstDataRow"),
    "columns": ElementArray("FlatFileColumns/FlatFileColumn", FLAT_FILE_COLUMN),
}
CONNECTION = {
    "ref_id": Attribute("refId"),
    "name": Attribute("ObjectName"),
    "creation_name": Attribute("CreationName"),
    "connection_string": Attribute(
        "ConnectionString", path="ObjectData/ConnectionManager"
    ),
    "layouts": ElementArray("ObjectData/ConnectionManager", FLAT_FILE_LAYOUT),
}
VARIABLE = {
    "name": Attribute("ObjectName"),
    "data_type": Attribute("DataType"),
    "description": Attribute("Description"),
    "value": Text("VariableValue"),
}
PARAMETER = VARIABLE | {"name": Attribute("Name"), "value": Attribute("Value")}
SETTINGS = {
    "connections": ElementArray("ConnectionManagers/ConnectionManager", CONNECTION),
    "root_as_connection": ElementArray("", CONNECTION),
    "variables": ElementArray("Variables/Variable", VARIABLE),
    "parameters": ElementArray("Parameter", PARAMETER),
}

CONSTRAINTS = ElementArray(
    "PrecedenceConstraints/PrecedenceConstraint",
    {
        "from_ref": Attribute("From"),
        "to_ref": Attribute("To"),
        "logical_and": Attribute("LogicalAnd"),
        "constraint_value": Attribute("Value"),
        "eval_op": Attribute("EvalOp"),
        "expr_text": Attribute("Expression"),
    },
)
TASK = {
    "ref_id": Attribute("refId"),
    "task_name": Attribute("ObjectName"),
    "creation_name": Attribute("CreationName"),
    "executable_type": Attribute("ExecutableType"),
    "description": Attribute("Description"),
    "dts_id": Attribute("DTSID"),
    "disabled": Attribute("Disabled"),
    "constraints": CONSTRAINTS,
    "called_package": Text("ObjectData/ExecutePackageTask/PackageName"),
    "called_connection": Text("ObjectData/ExecutePackageTask/Connection"),
    "sql_statement": Attribute("SqlStatementSource", path="ObjectData/SqlTaskData"),
}

PROPERTIES = ElementArray(
    "properties/property", {"name": Attribute("name"), "text": Text()}
)
COMPONENT = {
    "ref_id": Attribute("refId"),
    "component_name": Attribute("name"),
    "class_id": Attribute("componentClassID"),
    "properties": PROPERTIES,
    "connection_ref": Attribute(
        "connectionManagerRefId", path="connections/connection"
    ),
}
PATH = {"start_id": Attribute("startId"), "end_id": Attribute("endId")}

OUTPUT_COLUMN = {
    "name": Attribute("name"),
    "data_type": Attribute("dataType"),
    "length": Attribute("length"),
    "precision": Attribute("precision"),
    "scale": Attribute("scale"),
    "lineage_id": Attribute("lineageId"),
    "properties": PROPERTIES,
}
INPUT_COLUMN = OUTPUT_COLUMN | {
    "name": Attribute("cachedName"),
    "data_type": Attribute("cachedDataType"),
    "length": Attribute("cachedLength"),
    "external_id": Attribute("externalMetadataColumnId"),
}
EXTERNAL_COLUMN = {
    "ref_id": Attribute("refId"),
    "name": Attribute("name"),
    "data_type": Attribute("dataType"),
    "length": Attribute("length"),
    "precision": Attribute("precision"),
    "scale": Attribute("scale"),
}


def file_fields(detail: ParseDepth) -> dict[str, Field]:
    """Return the fields to read from the root element of any project file."""
    if detail < ParseDepth.TASKS:
        return SETTINGS if detail == ParseDepth.SETTINGS else {}
    task_fields = TASK | (
        _flow_fields(detail) if detail >= ParseDepth.COMPONENTS else {}
    )
    return SETTINGS | {
        "root_ref": Attribute("refId"),
        "root_constraints": CONSTRAINTS,
        "tasks": DescendantArray("Executable", "refId", task_fields),
    }


def _flow_fields(detail: ParseDepth) -> dict[str, Field]:
    inputs = {"ref_id": Attribute("refId")}
    outputs = {"ref_id": Attribute("refId"), "is_error": Attribute("isErrorOut")}
    if detail >= ParseDepth.COLUMNS:
        inputs["columns"] = ElementArray("inputColumns/inputColumn", INPUT_COLUMN)
        inputs["external"] = ElementArray(
            "externalMetadataColumns/externalMetadataColumn", EXTERNAL_COLUMN
        )
        outputs["columns"] = ElementArray("outputColumns/outputColumn", OUTPUT_COLUMN)
    ports = {
        "inputs": ElementArray("inputs/input", inputs),
        "outputs": ElementArray("outputs/output", outputs),
    }
    return {
        "components": ElementArray(
            "ObjectData/pipeline/components/component", COMPONENT | ports
        ),
        "paths": ElementArray("ObjectData/pipeline/paths/path", PATH),
    }
