"""What the package jobs should return, worked out file by file with plain loops."""

import re
from collections import Counter, defaultdict
from xml.etree import ElementTree

DTS = "{urn:example:dts}"
NS = {"DTS": DTS[1:-1]}
SOURCES = "OLEDBSource ExcelSource FlatFileSource XMLSource SqlServerCompactSource"
DESTINATIONS = "OLEDBDestination SqlServerDestination FlatFileDestination"
TRANSFORMS = "DerivedColumn ConditionalSplit Lookup Aggregate DataConversion DataConvert Sort UnionAll Merge"
ROLES = (
    dict.fromkeys(SOURCES.split(), "source")
    | dict.fromkeys(DESTINATIONS.split(), "destination")
    | dict.fromkeys(TRANSFORMS.split(), "transform")
)
TYPE_PATTERNS = {
    "Long": "^(i8|ui4)$",
    "Short": "^u?i2$",
    "Byte": "^u?i1$",
    "Float": "^r4$",
    "Date": "^date$",
    "Decimal": "^(cy|decimal|numeric)$",
    "Binary": "^bytes$",
    "String": "str",
    "Integer": "i4|int",
    "Double": "r8|float|double",
    "Boolean": "bool",
    "Timestamp": "dt|timestamp",
}
EDGE_TYPES = "contains", "control_flow", "data_flow", "package_dependency"
DEFAULTS = {
    "LogicalAnd": "True",
    "Value": "Success",
    "EvalOp": "Constraint",
    "Expression": "",
}
INPUT_COLUMNS = "inputs/input/inputColumns/inputColumn"
OUTPUT_COLUMNS = "outputs/output/outputColumns/outputColumn"


def get_dts_attribute(element, name, default=""):
    return element.get(DTS + name, default)


def properties(element):
    return [
        (each.get("name"), each.text or "")
        for each in element.findall("properties/property")
    ]


def components(flow, ending=""):
    found = flow.findall("DTS:ObjectData/pipeline/components/component", NS)
    return [each for each in found if each.get("componentClassID", "").endswith(ending)]


def paths(flow):
    return flow.findall("DTS:ObjectData/pipeline/paths/path", NS)


def get_called_package(task):
    tags = "PackageName", "Connection"
    names = (
        task.findtext(f"DTS:ObjectData/ExecutePackageTask/{tag}", "", NS)
        for tag in tags
    )
    return next((name.strip() for name in names if name.strip()), None)


def get_connection_setting(manager, label):
    inner = manager.find("DTS:ObjectData/DTS:ConnectionManager", NS)
    found = re.search(
        f"{label}=([^;]+)",
        "" if inner is None else get_dts_attribute(inner, "ConnectionString"),
    )
    return found and found[1]


def get_referenced_file(component, file):
    refs = [
        each.get("connectionManagerRefId")
        for each in component.findall("connections/*")
    ]
    if not re.search(r"\.(FlatFile|Excel|XML)", component.get("componentClassID")):
        return None
    for manager in file.root.findall("DTS:ConnectionManagers/*", NS):
        if (
            get_dts_attribute(manager, "refId") in refs[:1]
            and get_dts_attribute(manager, "CreationName") != "OLEDB"
        ):
            whole = get_dts_attribute(
                manager.find("DTS:ObjectData/*", NS), "ConnectionString"
            )
            return re.split(
                r"[\\/]", get_connection_setting(manager, "Data Source") or whole
            )[-1].strip()
    return None


def get_table_name(component):
    values = {name: text.strip() for name, text in properties(component)}
    if not (text := values.get("OpenRowset") or values.get("SqlCommand")):
        return None
    text = re.sub("[][\"']", "", text)
    return next(iter(re.findall(r"(?i)from\s+([^\s,]+)", text)), text)


def get_file_name(component, file):
    used = [
        each.get("connectionManagerRefId") for each in component.iter("connection")
    ][:1]
    managers = [
        manager
        for manager in file.managers
        if get_dts_attribute(manager, "refId") in used
    ]
    location = get_connection_setting(managers[0], "Data Source") if managers else None
    return location and location.strip().split("\\" if "\\" in location else "/")[-1]


def get_column_type(column):
    name = column.get("dataType", "").strip().lower()
    return next(
        (kind for kind, shape in TYPE_PATTERNS.items() if re.search(shape, name)),
        "String",
    )


def written(destination):
    for port in destination.findall("inputs/input"):
        external = {
            each.get("refId"): each for each in port.iter("externalMetadataColumn")
        }
        for column in port.iter("inputColumn"):
            yield column.get("lineageId"), external.get(
                column.get("externalMetadataColumnId"), {}
            )


def compute_distances(links, firsts):
    found, frontier, hops = {}, set(firsts), 1
    while frontier:
        found |= dict.fromkeys(frontier, hops)
        frontier = {
            end for node in frontier for end in links.get(node, ())
        } - found.keys()
        hops += 1
    return found


class PackageFile:
    def __init__(self, row):
        self.id = row["file_id"]
        self.project = row["project_id"]
        self.name = row["file_name"]
        try:
            self.root = ElementTree.fromstring(row["file_text"])
            self.malformed = False
        except ElementTree.ParseError:
            self.root = ElementTree.Element("nothing")
            self.malformed = True
        self.tasks = list(self._descend(self.root, 1))
        self.flows = [
            task
            for task, *_ in self.tasks
            if "Pipeline" in get_dts_attribute(task, "CreationName")
        ]
        self.managers = self.root.findall(
            "DTS:ConnectionManagers/DTS:ConnectionManager", NS
        )
        self.constraints = [
            (owner, constraint)
            for owner in self.root.iter(DTS + "Executable")
            for constraint in owner.findall("DTS:PrecedenceConstraints/*", NS)
        ]

    def _descend(self, parent, depth):
        for task in parent.findall("DTS:Executables/DTS:Executable", NS):
            yield task, get_dts_attribute(parent, "refId"), depth
            yield from self._descend(task, depth + 1)


class PackageCatalog:
    def __init__(self, rows):
        self.files = sorted(
            map(PackageFile, rows), key=lambda file: (file.name, file.id)
        )
        self.projects = {file.project for file in self.files}
        self.packages = self.named(".dtsx")

    def named(self, ending, project=None):
        return [
            f
            for f in self.files
            if f.name.endswith(ending) and project in (None, f.project)
        ]

    def flows(self):
        return [(file, flow) for file in self.packages for flow in file.flows]

    def catalog_tasks(self):
        names = "ObjectName", "CreationName", "ExecutableType", "Description", "DTSID"
        for file in self.packages:
            head = file.project, file.id, file.name[:-5], file.malformed
            for task, parent, depth in file.tasks:
                texts = (get_dts_attribute(task, name) for name in names)
                disabled = get_dts_attribute(task, "Disabled") == "True"
                yield *head, get_dts_attribute(
                    task, "refId"
                ), parent, depth, *texts, disabled
            if not file.tasks:
                yield *head, *[None] * 9

    def catalog_components(self):
        for file, flow in self.flows():
            for each in components(flow):
                values, class_id = dict(properties(each)), each.get(
                    "componentClassID", ""
                )
                connection = each.find(
                    "connections/connection[@connectionManagerRefId]"
                )
                yield (
                    *(
                        file.id,
                        get_dts_attribute(flow, "refId"),
                        each.get("refId", ""),
                        each.get("name", ""),
                    ),
                    *(class_id, ROLES.get(class_id.split(".")[-1], "other")),
                    *(
                        values.get(name, "").strip()
                        for name in ("OpenRowset", "SqlCommand")
                    ),
                    (
                        ""
                        if connection is None
                        else connection.get("connectionManagerRefId")
                    ),
                    *(
                        len(each.findall("inputs/input")),
                        len(each.findall("outputs/output")),
                    ),
                    len(each.findall("outputs/output[@isErrorOut='true']")),
                )

    def catalog_columns(self):
        spellings = {
            "input": ("cachedName", "cachedDataType", "cachedLength"),
            "output": ("name", "dataType", "length"),
        }
        ports = [
            (file, each, port)
            for file, flow in self.flows()
            for each in components(flow)
            for port in each.findall("inputs/input") + each.findall("outputs/output")
        ]
        for file, each, port in ports:
            name, kind, length = spellings[port.tag]
            is_error = port.tag == "output" and port.get("isErrorOut") == "true"
            for ordinal, column in enumerate(port.iter(f"{port.tag}Column"), start=1):
                sizes = (
                    column.get(size, "") for size in (length, "precision", "scale")
                )
                rules = (
                    text
                    for key, text in properties(column)
                    if key.lower() == "expression"
                )
                yield (
                    *(
                        file.id,
                        each.get("refId", ""),
                        port.get("refId", ""),
                        port.tag,
                        is_error,
                    ),
                    *(ordinal, column.get(name, ""), column.get(kind, "")),
                    *(int(size) if size.isdigit() else None for size in sizes),
                    *(column.get("lineageId", ""), next(rules, "").strip()),
                )

    def catalog_connections(self):
        defined = [
            (file, manager) for file in self.packages for manager in file.managers
        ]
        defined += [(file, file.root) for file in self.named(".conmgr")]
        kept = defaultdict(list)
        for file, manager in defined:
            key = file.project, get_dts_attribute(
                manager, "ObjectName"
            ).lower().replace(" ", "_")
            source = get_connection_setting(manager, "Data Source")
            if "OLEDB" in get_dts_attribute(manager, "CreationName"):
                database = (
                    get_connection_setting(manager, "Initial Catalog") or "master"
                )
                url = f"jdbc:sqlserver://{source or 'localhost'}:1433;databaseName={database}"
                kept[key].append(("jdbc", url, file.name))
            elif "EXCEL" in get_dts_attribute(manager, "CreationName"):
                kept[key].append(("file", source and source.strip(), file.name))
        used = {file.project for file in self.packages}
        return [
            (*key, *found[-1], len(found))
            for key, found in kept.items()
            if key[0] in used
        ]

    def catalog_parameters(self):
        for file in self.packages:
            values = {}
            for each in file.root.findall("DTS:Variables/DTS:Variable", NS):
                value = each.findtext("DTS:VariableValue", "", NS).strip()
                described = (
                    get_dts_attribute(each, "DataType"),
                    value,
                    get_dts_attribute(each, "Description"),
                )
                values[get_dts_attribute(each, "ObjectName")] = "package", *described
            for shared in self.named(".params", file.project):
                for each in shared.root.findall("Parameter"):
                    value = each.get("Value", "")
                    described = (
                        each.get("DataType", ""),
                        value,
                        each.get("Description", ""),
                    )
                    values[each.get("Name", "")] = "project", *described
            values.pop("", None)
            yield from (
                (file.project, file.id, name, *rest) for name, rest in values.items()
            )

    def dependency_edges(self, files=None):
        unset = [None] * 4
        for file in files or self.packages:
            for owner, each in file.constraints:
                ends = (
                    get_dts_attribute(owner, "refId"),
                    get_dts_attribute(each, "From"),
                    get_dts_attribute(each, "To"),
                )
                settings = (get_dts_attribute(each, *pair) for pair in DEFAULTS.items())
                yield file.id, "control_flow", *ends, *settings
            for flow in file.flows:
                for path in paths(flow):
                    ends = (
                        get_dts_attribute(flow, "refId"),
                        path.get("startId", ""),
                        path.get("endId", ""),
                    )
                    yield file.id, "data_flow", *ends, *unset
            for task, *_ in file.tasks:
                if name := get_called_package(task):
                    yield file.id, "package_dependency", *[
                        get_dts_attribute(task, "refId")
                    ] * 2, name, *unset

    def graph(self, file):
        package = file.id, "package", ""
        nodes, edges = {package}, set()
        for task, *_ in file.tasks:
            nodes.add(node := (file.id, "executable", get_dts_attribute(task, "refId")))
            edges.add((package, "contains", node))
            for other in self.named(".dtsx", file.project):
                if other.name == get_called_package(task):
                    edges.add((node, "package_dependency", (other.id, "package", "")))
        for _, each in file.constraints:
            start, end = (
                (file.id, "executable", get_dts_attribute(each, name, None))
                for name in ("From", "To")
            )
            if {start, end} <= nodes:
                edges.add((start, "control_flow", end))
        for flow in file.flows:
            nodes.add(
                flow_node := (file.id, "data_flow", get_dts_attribute(flow, "refId"))
            )
            owners = {}
            for each in components(flow):
                nodes.add(node := (file.id, "component", each.get("refId", "")))
                edges.add((flow_node, "contains", node))
                owners |= {
                    (port.tag, port.get("refId")): node for port in each.findall("*/*")
                }
            for path in paths(flow):
                start = owners.get(("output", path.get("startId")))
                end = owners.get(("input", path.get("endId")))
                if start and end:
                    edges.add((start, "data_flow", end))
        return nodes, edges

    def dependency_graph(self):
        for file in self.packages:
            nodes, edges = self.graph(file)
            yield from (
                (file.project, *start, kind, *end) for start, kind, end in edges
            )
            ends = nodes - {start for start, *_ in edges}
            yield from ((file.project, *node, *[None] * 4) for node in ends)

    def catalog_stats(self):
        for project in self.projects:
            graphs = [self.graph(file) for file in self.named(".dtsx", project)]
            nodes = Counter(node[1] for found, _ in graphs for node in found)
            edges = Counter(edge[1] for _, found in graphs for edge in found)
            yield (
                project,
                *(
                    nodes[kind]
                    for kind in ("package", "executable", "data_flow", "component")
                ),
                nodes.total(),
                *(edges[kind] for kind in EDGE_TYPES),
                edges.total(),
            )

    def dangling_references(self):
        found = set()
        for file in self.packages:
            refs = {
                "control_flow": {
                    get_dts_attribute(task, "refId") for task, *_ in file.tasks
                },
                "data_flow": {
                    port.get("refId") for port in file.root.findall(".//component/*/*")
                },
                "package_dependency": {
                    other.name for other in self.named(".dtsx", file.project)
                },
            }
            for _, kind, owner, start, end, *_ in self.dependency_edges([file]):
                ends = {end} if kind == "package_dependency" else {start, end}
                found |= {
                    (file.project, file.id, kind, owner, ref)
                    for ref in ends - refs[kind]
                }
        return found

    def package_table_usage(self):
        uses = defaultdict(Counter)
        endings = "Source", "Lookup", "Destination"
        for file, flow in self.flows():
            for ending in endings:
                for each in components(flow, ending):
                    if name := get_referenced_file(each, file) or get_table_name(each):
                        uses[file.project, file.id, name.lower()][ending] += 1
        return [
            (*key, *(counts[ending] for ending in endings))
            for key, counts in uses.items()
        ]

    def package_call_closure(self):
        for project in self.projects:
            files = self.named(".dtsx", project)
            calls = defaultdict(set)
            status = {}
            for file in sorted(files, key=lambda file: file.malformed):
                calls[file.id] = {
                    get_called_package(task) for task, *_ in file.tasks
                } - {None}
                calls[file.name] |= calls[file.id]
                status[file.name] = "malformed" if file.malformed else "ok"
            for file in files:
                for name, hops in compute_distances(calls, calls[file.id]).items():
                    yield project, file.id, name, hops, status.get(name, "missing")

    def task_run_order(self):
        for file in self.packages:
            parents = {
                get_dts_attribute(task, "refId"): parent
                for task, parent, _ in reversed(file.tasks)
            }
            before = {ref: set() for ref in parents}
            for _, each in file.constraints:
                start = get_dts_attribute(each, "From", None)
                end = get_dts_attribute(each, "To", None)
                if start in parents and parents[start] == parents.get(end):
                    before[end].add(start)
            steps = {}
            for step in range(1, len(parents) + 1):
                ready = {ref for ref in parents if before[ref] <= steps.keys()}
                steps |= dict.fromkeys(ready - steps.keys(), step)
            yield from (
                (file.id, ref, parent, steps.get(ref))
                for ref, parent in parents.items()
            )

    def extract_package_mappings(self):
        for file, flow in self.flows():
            for source in components(flow, "Source")[:1]:
                outputs = [
                    o for o in source.iter("output") if o.get("isErrorOut") != "true"
                ]
                if columns := outputs and list(outputs[0].iter("outputColumn")):
                    yield from self._paired(file, flow, source, columns)

    def _paired(self, file, flow, source, columns):
        file_name = get_file_name(source, file)
        fallback = (
            re.sub("[ -]", "_", get_dts_attribute(flow, "ObjectName").lower())
            + "_target"
        )
        destinations = [
            (
                each.get("refId", ""),
                get_table_name(each),
                [target for _, target in written(each)],
            )
            for each in components(flow, "Destination")
        ]
        for ref, table, targets in destinations or [("", None, columns)]:
            for index, target in enumerate(targets):
                yield (
                    *(
                        file.id,
                        get_dts_attribute(flow, "refId"),
                        ref,
                        index + 1,
                        get_table_name(source),
                        file_name,
                    ),
                    columns[index if index < len(columns) else 0].get("name"),
                    *(
                        fallback if table is None else table,
                        target.get("name"),
                        get_column_type(target),
                    ),
                )

    def feeds(self, flow):
        """For each output column, the columns that it is made from."""
        mentions = re.compile(r"#\{(.*?)\}").findall
        feeds = {}
        for each in components(flow):
            keys = [
                column.get("lineageId")
                for column in each.findall(INPUT_COLUMNS)
                if "JoinToReferenceColumn" in dict(properties(column))
            ]
            for column in each.findall(OUTPUT_COLUMNS):
                feeds[column.get("lineageId")] = [
                    other
                    for name, text in properties(column)
                    for other in mentions(text)
                    + keys * (name == "CopyFromReferenceColumn")
                ]
        for column in flow.iter("inputColumn"):
            for target in mentions(
                dict(properties(column)).get("OutputColumnLineageID", "")
            ):
                feeds.get(target, []).append(column.get("lineageId"))
        return feeds

    def package_column_lineage(self):
        for file, flow in self.flows():
            feeds = self.feeds(flow)
            sources = {
                column.get("lineageId"): (each.get("refId"), column.get("name"))
                for each in components(flow, "Source")
                for column in each.findall(OUTPUT_COLUMNS)
            }
            for each in components(flow, "Destination"):
                for start, target in written(each):
                    found = [
                        sources[node]
                        for node in compute_distances(feeds, [start])
                        if node in sources
                    ]
                    for source in found or [(None, None)]:
                        yield file.id, each.get("refId"), target.get("name"), *source
