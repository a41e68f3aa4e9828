"""A small synthetic project whose packages cover edge cases."""

from xml.sax.saxutils import escape, quoteattr


def element(tag: str, *children: str, **attributes) -> str:
    prefix = "DTS:" if tag.startswith("DTS:") else ""
    rendered_attrs = (
        f" {prefix}{key}={quoteattr(value)}"
        for key, value in attributes.items()
        if value
    )
    return f"<{tag}{''.join(rendered_attrs)}>{''.join(children)}</{tag}>"


def properties(**props: str) -> str:
    children = (
        element("property", escape(text), name=name) for name, text in props.items()
    )
    return element("properties", *children)


def output_column(lineage_id: str, data_type: str = "wstr", **props: str) -> str:
    name = lineage_id.split(".")[-1]
    attributes = {
        "name": name,
        "lineageId": lineage_id,
        "dataType": data_type,
        "length": "max",
    }
    return element("outputColumn", properties(**props), **attributes)


def reads(lineage_id: str, external_column_id: str | None = None, **props: str) -> str:
    attributes = {
        "lineageId": lineage_id,
        "externalMetadataColumnId": external_column_id,
        "cachedLength": "20",
    }
    return element("inputColumn", properties(**props), **attributes)


def component(
    ref, kind, inputs=(), outputs=(), targets=(), connection=None, **props
) -> str:
    external_columns = (
        element("externalMetadataColumn", refId=t, name=t, dataType="i4")
        for t in targets
    )
    input_children = element("inputColumns", *inputs), element(
        "externalMetadataColumns", *external_columns
    )
    error_columns = element("outputColumns", output_column(f"{ref}.ErrorCode"))
    return element(
        "component",
        properties(**props),
        element(
            "connections", element("connection", connectionManagerRefId=connection)
        ),
        element("inputs", element("input", *input_children, refId=f"{ref}.in")),
        element(
            "outputs",
            element("output", error_columns, refId=f"{ref}.error", isErrorOut="true"),
            element("output", element("outputColumns", *outputs), refId=f"{ref}.out"),
        ),
        refId=ref,
        name=ref,
        componentClassID=f"Vendor.{kind}",
    )


def task(ref, *subtasks: str, order=(), data="", **attributes) -> str:
    constraints = (
        element("DTS:PrecedenceConstraint", From=start, To=end) for start, end in order
    )
    children = element("DTS:Executables", *subtasks), element(
        "DTS:PrecedenceConstraints", *constraints
    )
    return element("DTS:Executable", data, *children, refId=ref, **attributes)


def data_flow_task(
    ref: str, components: list[str], paths: list[tuple[str, str]], **attributes
) -> str:
    path_elements = (
        element("path", startId=start, endId=f"{end}.in") for start, end in paths
    )
    pipeline = element(
        "pipeline", element("components", *components), element("paths", *path_elements)
    )
    data = element("DTS:ObjectData", pipeline)
    return task(ref, data=data, CreationName="Vendor.Pipeline", **attributes)


def execute_package_task(ref: str, package_name: str, connection: str = "") -> str:
    target = element("PackageName", package_name), element("Connection", connection)
    return task(
        ref, data=element("DTS:ObjectData", element("ExecutePackageTask", *target))
    )


def connection_manager(name: str, kind: str, connection_string: str) -> str:
    inner = element("DTS:ConnectionManager", ConnectionString=connection_string)
    data = element("DTS:ObjectData", inner)
    return element(
        "DTS:ConnectionManager", data, refId=name, ObjectName=name, CreationName=kind
    )


def document(root: str) -> str:
    return '\ufeff<?xml version="1.0"?>' + root.replace(
        " ", ' xmlns:DTS="urn:example:dts" ', 1
    )


PAY_FLOW = data_flow_task(
    "pay",
    [
        component(
            "load",
            "OLEDBDestination",
            [
                reads("cast.Pay", "Salary"),
                reads("join.Country", "Country"),
                reads("both.Total", "Total"),
                reads("clean.Today", "Loaded"),
                reads("nowhere", "Orphan"),
            ],
            targets=["Salary", "Country", "Total", "Loaded", "Orphan"],
            OpenRowset="[ods].[Staff]",
        ),
        component(
            "spill", "FlatFileDestination", [reads("read.Pay", "Raw")], targets=["Raw"]
        ),
        component(
            "both",
            "DerivedColumn",
            outputs=[
                output_column("both.Total", Expression="#{read.Pay} + #{cast.Pay}")
            ],
        ),
        component(
            "join",
            "Lookup",
            [reads("read.Code", JoinToReferenceColumn="Code")],
            [output_column("join.Country", CopyFromReferenceColumn="Name")],
            SqlCommand="select *\nFROM\t[ref].[Country], other",
        ),
        component(
            "cast",
            "DataConvert",
            outputs=[output_column("cast.Pay", "i4", Source="#{read.Pay}")],
        ),
        component(
            "clean",
            "DerivedColumn",
            [
                reads(
                    "read.Pay",
                    Expression="TRIM(#{read.Pay})",
                    FriendlyExpression="TRIM(Pay)",
                )
            ],
            [output_column("clean.Today", EXPRESSION=" GETDATE() ")],
        ),
        component(
            "late",
            "DerivedColumn",
            [reads("read.Code", Expression="UPPER(#{read.Code})")],
        ),
        component(
            "read",
            "ExcelSource",
            outputs=[output_column("read.Pay"), output_column("read.Code")],
            connection="Staff Book",
            OpenRowset="Staff$",
        ),
    ],
    [
        ("read.out", "clean"),
        ("clean.error", "spill"),
        ("clean.out", "cast"),
        ("clean.out", "cast"),
        ("cast.out", "join"),
        ("join.out", "late"),
        ("late.out", "both"),
        ("both.out", "load"),
        ("both.out", "removed"),
    ],
    ObjectName="Load Pay-Roll",
)

_NESTED = execute_package_task("innermost", " Missing.dtsx\n")
for _depth in range(40):
    _NESTED = task(f"box {_depth}", _NESTED)

_VARIABLE = element(
    "DTS:Variable", element("DTS:VariableValue", " 0100 "), ObjectName="Limit"
)
_SETTINGS = (
    element("DTS:Variables", _VARIABLE, element("DTS:Variable", ObjectName="Mode"))
    + element(
        "DTS:ConnectionManagers",
        connection_manager(
            "Staff Book",
            "EXCEL",
            r"Data Source=;Data Source= D:\in/out\staff.xlsx ;HDR=1",
        ),
        connection_manager("store", "OLEDB", "Data Source=old.example.invalid"),
    )
    + "<DTS:DesignTimeProperties><![CDATA[<DTS:Executable/>]]></DTS:DesignTimeProperties>"
)
_MAIN = task(
    "Package",
    *(
        PAY_FLOW,
        _NESTED,
        execute_package_task("next", "", "Step 100%.dtsx"),
        execute_package_task("broken", "Cut.dtsx"),
    ),
    *(
        task("a", Disabled="True", Description="R&D <first>"),
        task("b"),
        task("c"),
        task("d"),
    ),
    task("holder", task("a"), task("e")),
    order=[
        *(("pay", "next"), ("pay", "broken"), ("next", "broken")),
        *(
            ("a", "b"),
            ("b", "a"),
            ("b", "c"),
            ("d", "d"),
            ("pay", "e"),
            ("gone", "pay"),
        ),
    ],
    data=_SETTINGS,
)
_SOURCE_ONLY = data_flow_task(
    "copy",
    [component("only", "XMLSource", outputs=[output_column("only.Id", "ui1")])],
    [],
)

TEXTS = {
    (1, "Main.dtsx"): document(_MAIN),
    (1, "Main.dtsx.bak"): document(_MAIN),
    (1, "Step 100%.dtsx"): document(
        task("Package", execute_package_task("back", "Main.dtsx"), _SOURCE_ONLY)
    ),
    (1, "Cut.dtsx"): document(_MAIN)[:-20],
    (1, "Empty.dtsx"): "",
    (1, "Idle.dtsx"): document(task("Package")),
    (1, "A.conmgr"): document(
        connection_manager("Store", "OLEDB", "Initial Catalog=shop")
    ),
    (
        1,
        "Project.params",
    ): '<P:Parameters xmlns:P="urn:p"><Parameter Name="Mode" Value="a&lt;b"/>'
    '<Parameter Name="limit" Value=" 5"/><Parameter Value="nameless"/></P:Parameters>',
    (2, "Lonely.conmgr"): document(connection_manager("Store", "OLEDB", "")),
    (3, "notes.txt"): "nothing to see",
}
FILES = [
    {"file_id": file_id, "project_id": project_id, "file_name": name, "file_text": text}
    for file_id, ((project_id, name), text) in enumerate(TEXTS.items(), start=1)
]
